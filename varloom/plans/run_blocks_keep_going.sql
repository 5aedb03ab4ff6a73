-- The outcome of every manifest block.
WITH
blocks AS (SELECT DISTINCT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM ld_blocks),
depths AS (
    SELECT s.chrom, s.pos, t.track, count(*) AS depth
    FROM (SELECT DISTINCT chrom, pos FROM block_variants) s
    JOIN track_intervals t ON t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY ALL
),
deepest AS (
    SELECT block_id, max(depth) AS depth FROM block_variants JOIN depths USING (chrom, pos) GROUP BY ALL
),
lists AS (
    SELECT block_id, count(*) AS n, bool_or(chrom IS NULL OR pos IS NULL OR pos < 1) AS misplaced
    FROM block_variants GROUP BY ALL
)
SELECT block_id,
       CASE WHEN n IS NULL THEN 'no_list' WHEN misplaced THEN 'bad_position'
            WHEN depth > 127 THEN 'count_overflow' ELSE 'done' END AS status,
       coalesce(n, 0) AS list_rows, CAST(coalesce(depth, 0) AS INT) AS max_count,
       if(status = 'done', n, 0) AS rows_written
FROM blocks LEFT JOIN lists USING (block_id) LEFT JOIN deepest USING (block_id)
