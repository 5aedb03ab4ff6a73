-- Evidence with the variant ids of its rsid.
SELECT e.*, c.variant_id FROM regulatory_evidence e JOIN rsid_crosswalk c USING (rsid)
