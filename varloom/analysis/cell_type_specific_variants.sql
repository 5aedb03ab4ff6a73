-- The variants that exactly one cell type covers.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
context AS (
    SELECT s.chrom, s.pos,
        count(DISTINCT t.track) FILTER (t.track IN (SELECT track FROM cell_types)) AS open_cell_types,
        count(*) FILTER (t.track = 'RoCC') > 0 AS in_rocc,
        count(*) FILTER (t.track = 'UCE') > 0 AS in_uce
    FROM (SELECT DISTINCT chrom, pos FROM variants) s
    LEFT JOIN track_intervals t ON t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY ALL
)
SELECT v.*, track, max(peak_score) FILTER (NOT isnan(peak_score)) AS best_peak_score,
       in_rocc OR in_uce AS is_conserved
FROM variants v JOIN context USING (chrom, pos)
JOIN track_intervals t ON t.chrom = v.chrom AND t.start_pos < v.pos AND v.pos <= t.end_pos
WHERE open_cell_types = 1 AND track IN (SELECT track FROM cell_types)
GROUP BY ALL
