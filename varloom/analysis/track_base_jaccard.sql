-- The bases that every two tracks share, from the overlaps of their merged runs.
WITH
sound AS (SELECT * FROM track_intervals WHERE chrom IS NOT NULL AND start_pos < end_pos),
opening AS (
    SELECT *, coalesce(start_pos > max(end_pos) OVER earlier, true) AS opens
    FROM sound
    WINDOW earlier AS (
        PARTITION BY track, chrom ORDER BY start_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
runs AS (
    SELECT track, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos
    FROM (
        SELECT *, count_if(opens) OVER (PARTITION BY track, chrom ORDER BY start_pos) AS run
        FROM opening
    )
    GROUP BY track, chrom, run
),
sizes AS (SELECT track, sum(end_pos - start_pos) AS bases FROM runs GROUP BY ALL),
pairs AS (
    SELECT a.track AS track_a, b.track AS track_b,
           sum(least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos))::BIGINT AS shared_bases
    FROM runs a JOIN runs b ON a.chrom = b.chrom AND a.start_pos < b.end_pos AND b.start_pos < a.end_pos
    WHERE a.track < b.track GROUP BY ALL
)
SELECT p.*, CAST(a.bases + b.bases - shared_bases AS BIGINT) AS union_bases,
       shared_bases / union_bases AS jaccard
FROM pairs p JOIN sizes a ON a.track = track_a JOIN sizes b ON b.track = track_b
