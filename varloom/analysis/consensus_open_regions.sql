-- The cell types' intervals united into regions.
WITH
sound AS (SELECT * FROM track_intervals WHERE chrom IS NOT NULL AND start_pos < end_pos),
opening AS (
    SELECT *, coalesce(start_pos > max(end_pos) OVER earlier, true) AS opens
    FROM sound WHERE track IN (SELECT track FROM cell_types)
    WINDOW earlier AS (
        PARTITION BY chrom ORDER BY start_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos, count(*) AS interval_rows,
       CAST(count(DISTINCT track) AS INT) AS open_cell_types
FROM (SELECT *, count_if(opens) OVER (PARTITION BY chrom ORDER BY start_pos) AS region FROM opening)
GROUP BY chrom, region
