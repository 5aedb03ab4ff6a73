-- Nearby promoters and enhancers whose sets of open cell types are alike.
WITH
elements AS (
    SELECT chrom, start_pos, end_pos, list(ccre_label) AS labels
    FROM regulatory_elements WHERE chrom IS NOT NULL AND start_pos < end_pos GROUP BY ALL
),
active AS (
    SELECT e.*, list(DISTINCT track) AS cells
    FROM elements e JOIN track_intervals t
      ON t.chrom = e.chrom AND t.start_pos < e.end_pos AND e.start_pos < t.end_pos
    WHERE t.start_pos < t.end_pos AND track IN (SELECT track FROM cell_types)
    GROUP BY ALL
)
SELECT p.chrom, p.start_pos AS promoter_start, p.end_pos AS promoter_end,
       e.start_pos AS enhancer_start, e.end_pos AS enhancer_end,
       CAST(len(list_intersect(p.cells, e.cells)) AS INT) AS shared_cell_types,
       shared_cell_types / len(list_distinct(p.cells || e.cells)) AS jaccard
FROM active p JOIN active e ON e.chrom = p.chrom AND abs(e.start_pos - p.start_pos) <= 100000
WHERE list_contains(p.labels, 'PLS') AND list_has_any(e.labels, ['dELS', 'pELS'])
  AND (p.start_pos <> e.start_pos OR p.end_pos <> e.end_pos)
  AND shared_cell_types >= 3 AND jaccard >= 0.5
