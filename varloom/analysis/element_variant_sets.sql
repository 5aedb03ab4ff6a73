-- The rare variants of each element that covers at least two.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
elements AS (
    SELECT chrom, start_pos, end_pos, list(ccre_label) AS labels
    FROM regulatory_elements WHERE chrom IS NOT NULL AND start_pos < end_pos GROUP BY ALL
),
frequencies AS (
    SELECT variant_id, max(af) FILTER (af BETWEEN 0 AND 1 AND NOT isnan(af)) AS af
    FROM allele_frequencies GROUP BY ALL
)
SELECT e.chrom, start_pos, end_pos, CAST(count(*) AS INT) AS variants,
       list(variant_id ORDER BY pos, variant_id) AS variant_ids,
       sum(coalesce(af, 1e-7)) AS total_frequency
FROM variants v LEFT JOIN frequencies USING (variant_id)
JOIN elements e ON e.chrom = v.chrom AND e.start_pos < v.pos AND v.pos <= e.end_pos
WHERE coalesce(af, 1e-7) < 0.01
GROUP BY ALL HAVING count(*) >= 2
