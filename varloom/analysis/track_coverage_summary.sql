-- What each track covers. The deepest pile always lies on some interval's first base.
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
piles AS (
    SELECT s.track, count(*) AS depth
    FROM (SELECT DISTINCT track, chrom, start_pos + 1 AS pos FROM sound) s
    JOIN sound t ON t.track = s.track AND t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY s.track, s.chrom, s.pos
)
SELECT track,
       (SELECT count(*) FROM sound WHERE track = t.track) AS interval_rows,
       (SELECT count(*) FROM runs WHERE track = t.track) AS merged_runs,
       (SELECT coalesce(sum(end_pos - start_pos), 0) FROM runs WHERE track = t.track)::BIGINT
           AS bases_covered,
       (SELECT coalesce(max(depth), 0) FROM piles WHERE track = t.track)::INT AS max_depth,
       (SELECT count(*) FROM hits WHERE track = t.track) AS variants_covered
FROM (SELECT DISTINCT track FROM track_intervals) t
