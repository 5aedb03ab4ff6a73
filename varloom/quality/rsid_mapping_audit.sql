-- How many variants the crosswalk has for each evidence rsid.
WITH
rsids AS (
    SELECT rsid, count(*) AS evidence_rows FROM regulatory_evidence WHERE rsid IS NOT NULL GROUP BY ALL
),
mapped AS (
    SELECT rsid, evidence_rows, count(DISTINCT variant_id) AS mapped_ids,
           count(DISTINCT variant_id) FILTER (variant_id IN (SELECT variant_id FROM block_variants))
               AS listed_ids
    FROM rsids LEFT JOIN rsid_crosswalk USING (rsid) GROUP BY ALL
)
SELECT *, CASE
    WHEN mapped_ids > 1 THEN 'ambiguous'
    WHEN mapped_ids = 1 THEN 'unique'
    WHEN translate(trim(rsid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        IN (SELECT rsid FROM rsid_crosswalk WHERE variant_id IS NOT NULL) THEN 'fixable'
    ELSE 'unmapped' END AS status
FROM mapped
