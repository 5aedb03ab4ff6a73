-- The correlation over all variants of being covered by each of two tracks.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
hits AS (
    SELECT DISTINCT t.track, v.*
    FROM variants v JOIN track_intervals t
      ON t.chrom = v.chrom AND t.start_pos < v.pos AND v.pos <= t.end_pos
),
sizes AS (SELECT track, count(*) AS covered FROM hits GROUP BY ALL),
shared AS (
    SELECT a.track AS track_a, b.track AS track_b, count(*) AS covered
    FROM hits a JOIN hits b USING (chrom, pos, variant_id) GROUP BY ALL
),
pairs AS (
    SELECT a.track AS track_a, b.track AS track_b, a.covered AS covered_a, b.covered AS covered_b,
           coalesce(s.covered, 0) AS covered_both, (SELECT count(*) FROM variants)::HUGEINT AS n
    FROM sizes a JOIN sizes b ON a.track < b.track
    LEFT JOIN shared s ON s.track_a = a.track AND s.track_b = b.track
)
SELECT * EXCLUDE (n),
       (n * covered_both - covered_a * covered_b)
           / nullif(sqrt(covered_a * (n - covered_a) * covered_b * (n - covered_b)), 0) AS correlation
FROM pairs
