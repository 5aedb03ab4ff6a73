-- The span of each list on each chromosome, set against the manifest.
WITH
blocks AS (SELECT DISTINCT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM ld_blocks),
usable AS (SELECT * FROM block_variants WHERE COLUMNS(*) IS NOT NULL AND pos >= 1),
spans AS (
    SELECT block_id, chrom, min(pos) - 1 AS span_start, max(pos) AS span_end,
           count(*) AS variant_rows, count(DISTINCT pos) AS sites
    FROM usable GROUP BY ALL
)
SELECT s.*, b.block_id IS NOT NULL AS is_listed,
       coalesce(b.chrom = s.chrom AND start_pos <= span_start AND span_end <= end_pos, false)
           AS inside_bounds
FROM spans s LEFT JOIN blocks b ON b.block_id = s.block_id
