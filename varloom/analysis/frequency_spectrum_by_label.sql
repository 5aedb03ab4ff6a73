-- Variants per element class and bin of minor allele frequency.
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
frequencies AS (
    SELECT variant_id, max(af) FILTER (af BETWEEN 0 AND 1 AND NOT isnan(af)) AS af
    FROM allele_frequencies GROUP BY ALL
),
binned AS (
    SELECT ccre_label,
           CASE WHEN maf IS NULL THEN 'unknown' WHEN maf = 0 THEN 'absent'
                WHEN maf < 1e-3 THEN 'very_rare' WHEN maf < 1e-2 THEN 'rare'
                WHEN maf < 5e-2 THEN 'low' ELSE 'common' END AS maf_bin,
           count(*) AS variants
    FROM (SELECT *, least(af, 1 - af) AS maf FROM labelled LEFT JOIN frequencies USING (variant_id))
    GROUP BY ALL
)
SELECT *, variants / sum(variants) OVER (PARTITION BY ccre_label) AS label_share FROM binned
