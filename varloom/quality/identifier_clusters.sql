-- The transitive closure of sharing an rsid.
WITH RECURSIVE
links AS (
    SELECT DISTINCT * FROM (SELECT rsid, variant_id FROM rsid_crosswalk)
    WHERE COLUMNS(*) IS NOT NULL
),
reached (variant_id, origin) AS (
    SELECT variant_id, variant_id FROM links
    UNION
    SELECT b.variant_id, origin
    FROM reached JOIN links a USING (variant_id) JOIN links b ON b.rsid = a.rsid
    WHERE origin < b.variant_id
),
members AS (SELECT variant_id, min(origin) AS cluster_id FROM reached GROUP BY ALL),
clusters AS (
    SELECT cluster_id, count(DISTINCT variant_id) AS cluster_variants,
           count(DISTINCT rsid) AS cluster_rsids
    FROM members JOIN links USING (variant_id) GROUP BY ALL
)
SELECT * FROM members JOIN clusters USING (cluster_id)
