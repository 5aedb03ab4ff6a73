-- The other sites of a block within 10,000 bases of each site.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT block_id, chrom, pos FROM block_variants)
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
),
others AS (SELECT * FROM variants JOIN context USING (chrom, pos))
SELECT v.*, CAST(count(*) FILTER (o.pos <> v.pos) AS INT) AS neighbours,
       CAST(count(*) FILTER (o.pos <> v.pos AND open_cell_types > 0) AS INT) AS open_neighbours,
       CAST(count(*) FILTER (o.pos <> v.pos AND (in_rocc OR in_uce)) AS INT) AS conserved_neighbours
FROM variants v JOIN others o
  ON o.block_id = v.block_id AND o.chrom = v.chrom AND abs(o.pos - v.pos) <= 10000
GROUP BY ALL
