-- Variants with each kind of evidence, per element class.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
labelled AS (
    SELECT DISTINCT v.*, coalesce(e.ccre_label, 'none') AS ccre_label
    FROM variants v LEFT JOIN regulatory_elements e
      ON e.chrom = v.chrom AND e.start_pos < v.pos AND v.pos <= e.end_pos AND e.ccre_label IS NOT NULL
),
evidence AS (
    SELECT variant_id, bool_or(COLUMNS('^(chip|chromatin_accessibility|qtl|pwm)$'))
    FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid) GROUP BY variant_id
)
SELECT ccre_label, count(*) AS variants, count(e.variant_id) AS with_evidence,
       count(*) FILTER (chip) AS with_chip,
       count(*) FILTER (chromatin_accessibility) AS with_accessibility,
       count(*) FILTER (qtl) AS with_qtl, count(*) FILTER (pwm) AS with_pwm,
       with_qtl / nullif(with_evidence, 0) AS qtl_rate
FROM labelled v LEFT JOIN evidence e ON e.variant_id = v.variant_id GROUP BY ccre_label
