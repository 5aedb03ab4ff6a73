-- List rows with the flags of every evidence row that reaches them.
WITH
evidence AS (SELECT * FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid))
SELECT v.*,
       coalesce(chip, false) AS chip,
       coalesce(chromatin_accessibility, false) AS chromatin_accessibility,
       coalesce(qtl, false) AS qtl,
       coalesce(pwm, false) AS pwm
FROM block_variants v LEFT JOIN evidence USING (variant_id)
