-- The bases of each element that lie in each track, summarised per element.
WITH
elements AS (
    SELECT chrom, start_pos, end_pos, list(ccre_label) AS labels
    FROM regulatory_elements WHERE chrom IS NOT NULL AND start_pos < end_pos GROUP BY ALL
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
shares AS (
    SELECT e.chrom, e.start_pos, e.end_pos, track, track IN (SELECT track FROM cell_types) AS is_cell,
           sum(least(e.end_pos, r.end_pos) - greatest(e.start_pos, r.start_pos))::BIGINT AS bases
    FROM elements e
    LEFT JOIN runs r ON r.chrom = e.chrom AND r.start_pos < e.end_pos AND e.start_pos < r.end_pos
    GROUP BY e.chrom, e.start_pos, e.end_pos, track
)
SELECT chrom, start_pos, end_pos, CAST(count(*) FILTER (is_cell) AS INT) AS open_cell_types,
       first(track ORDER BY bases DESC, track) FILTER (is_cell) AS top_track,
       coalesce(max(bases) FILTER (is_cell), 0) AS top_bases,
       coalesce(max(bases) FILTER (track = 'RoCC'), 0) AS conserved_bases
FROM shares GROUP BY ALL
