-- The standard labels that cover a variant only through elements at its block's edge.
WITH
usable AS (SELECT * FROM block_variants WHERE COLUMNS(*) IS NOT NULL AND pos >= 1),
spans AS (SELECT block_id, chrom, min(pos) - 1 AS lo, max(pos) AS hi FROM usable GROUP BY ALL),
labelled AS (
    SELECT block_id, v.chrom, pos, variant_id, ccre_label,
           bool_or(start_pos > lo AND end_pos < hi) AS kept
    FROM usable v JOIN spans USING (block_id, chrom)
    JOIN regulatory_elements e ON e.chrom = v.chrom AND e.start_pos < v.pos AND v.pos <= e.end_pos
    WHERE ccre_label IN ('CA', 'CA-CTCF', 'CA-H3K4me3', 'CA-TF', 'PLS', 'TF', 'dELS', 'pELS')
    GROUP BY ALL
)
SELECT * EXCLUDE (kept),
       NOT bool_or(kept) OVER (PARTITION BY block_id, chrom, pos, variant_id) AS loses_all
FROM labelled QUALIFY NOT kept
