-- Distinct variants and their main annotations per block, per chromosome and in all.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT block_id, chrom, pos, variant_id FROM block_variants)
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
site_labels AS (
    SELECT s.chrom, s.pos, list(e.ccre_label) AS labels
    FROM (SELECT DISTINCT chrom, pos FROM variants) s
    JOIN regulatory_elements e ON e.chrom = s.chrom AND e.start_pos < s.pos AND s.pos <= e.end_pos
    GROUP BY ALL
),
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id,
           max(am_pathogenicity) AS am_pathogenicity
    FROM missense_scores WHERE am_pathogenicity BETWEEN 0 AND 1 AND NOT isnan(am_pathogenicity)
    GROUP BY ALL
),
described AS (
    SELECT *, (chrom, pos, variant_id) AS variant
    FROM variants JOIN context USING (chrom, pos) LEFT JOIN site_labels USING (chrom, pos)
    LEFT JOIN scores USING (variant_id)
)
SELECT CASE WHEN d.chrom IS NULL THEN 'genome' WHEN d.block_id IS NULL THEN 'chrom' ELSE 'block' END
           AS grain,
       coalesce(d.chrom, '*') AS chrom, coalesce(d.block_id, '*') AS block_id,
       count(DISTINCT variant) AS variants,
       count(DISTINCT variant) FILTER (open_cell_types > 0) AS open_variants,
       count(DISTINCT variant) FILTER (in_rocc OR in_uce) AS conserved_variants,
       count(DISTINCT variant) FILTER (labels IS NOT NULL) AS element_variants,
       count(DISTINCT variant) FILTER (am_pathogenicity IS NOT NULL) AS scored_variants
FROM described d GROUP BY ROLLUP (d.chrom, d.block_id)
