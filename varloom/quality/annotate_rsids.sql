-- The well-formed rsids of each listed variant id.
WITH
named AS (
    SELECT variant_id, list(rsid ORDER BY TRY_CAST(rsid[3:] AS BIGINT), rsid) AS rsids
    FROM (SELECT DISTINCT * FROM rsid_crosswalk WHERE regexp_full_match(rsid, 'rs[0-9]{1,18}'))
    GROUP BY ALL
),
ids AS (
    SELECT DISTINCT * FROM (SELECT variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT v.variant_id, coalesce(n.rsids, []) AS rsids, n.rsids[1] AS preferred_rsid,
       EXISTS (FROM rsid_crosswalk c WHERE c.rsid = n.rsids[1] AND c.variant_id <> v.variant_id)
           AS preferred_is_shared
FROM ids v LEFT JOIN named n USING (variant_id)
