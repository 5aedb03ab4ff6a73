-- The covering intervals of each counted track, for every listed variant.
WITH
listed AS (
    SELECT * FROM block_variants
    WHERE COLUMNS(*) IS NOT NULL AND pos >= 1
      AND block_id IN (SELECT chrom || '_' || start_pos || '_' || end_pos FROM ld_blocks)
),
covering AS (
    SELECT s.chrom, s.pos, list(t.track) AS tracks
    FROM (SELECT DISTINCT chrom, pos FROM listed) s
    LEFT JOIN track_intervals t ON t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY ALL
),
counts AS (
    SELECT chrom, pos,
        [CAST(len([t FOR t IN tracks IF t = cell]) AS INT) FOR cell IN cells] AS cell_counts,
        CAST(len([t FOR t IN tracks IF t = 'RoCC']) AS INT) AS rocc,
        CAST(len([t FOR t IN tracks IF t = 'UCE']) AS INT) AS uce
    FROM (
        SELECT *, (SELECT coalesce(list(track ORDER BY track), []) FROM cell_types) AS cells
        FROM covering
    )
)
SELECT block_id, chrom, pos - 1 AS start_pos, pos AS end_pos, variant_id, ref_allele, alt_allele,
       cell_counts, rocc, uce
FROM listed JOIN counts USING (chrom, pos)
