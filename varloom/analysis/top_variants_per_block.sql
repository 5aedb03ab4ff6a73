-- The ten best supported variants of each block.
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
evidence AS (
    SELECT variant_id, bool_or(COLUMNS('^(chip|chromatin_accessibility|qtl|pwm)$'))
    FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid) GROUP BY variant_id
),
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id,
           max(am_pathogenicity) AS am_pathogenicity
    FROM missense_scores WHERE am_pathogenicity BETWEEN 0 AND 1 AND NOT isnan(am_pathogenicity)
    GROUP BY ALL
),
supported AS (
    SELECT v.*, coalesce(am_pathogenicity, 0) AS score,
           [open_cell_types > 0, in_rocc OR in_uce, labels IS NOT NULL,
            chip, chromatin_accessibility, qtl, pwm] AS facts
    FROM variants v JOIN context USING (chrom, pos) LEFT JOIN site_labels USING (chrom, pos)
    LEFT JOIN evidence USING (variant_id) LEFT JOIN scores USING (variant_id)
)
SELECT block_id,
       CAST(row_number() OVER (
           PARTITION BY block_id ORDER BY support DESC, score DESC, pos, chrom, variant_id
       ) AS INT) AS block_rank,
       chrom, pos, variant_id, support, score AS am_pathogenicity
FROM (SELECT *, CAST(len([fact FOR fact IN facts IF fact]) AS INT) AS support FROM supported)
QUALIFY block_rank <= 10
