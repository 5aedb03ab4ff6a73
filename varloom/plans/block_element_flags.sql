-- The elements strictly inside the span of each block's variants.
WITH
usable AS (SELECT * FROM block_variants WHERE COLUMNS(*) IS NOT NULL AND pos >= 1),
spans AS (SELECT block_id, chrom, min(pos) - 1 AS lo, max(pos) AS hi FROM usable GROUP BY ALL),
elements AS (
    SELECT chrom, start_pos, end_pos, list(ccre_label) AS labels
    FROM regulatory_elements WHERE chrom IS NOT NULL AND start_pos < end_pos GROUP BY ALL
)
SELECT block_id, chrom, start_pos, end_pos,
       coalesce(list_contains(labels, 'CA'), false) AS ca,
       coalesce(list_contains(labels, 'CA-CTCF'), false) AS ca_ctcf,
       coalesce(list_contains(labels, 'CA-H3K4me3'), false) AS ca_h3k4me3,
       coalesce(list_contains(labels, 'CA-TF'), false) AS ca_tf,
       coalesce(list_contains(labels, 'PLS'), false) AS pls,
       coalesce(list_contains(labels, 'TF'), false) AS tf,
       coalesce(list_contains(labels, 'dELS'), false) AS dels,
       coalesce(list_contains(labels, 'pELS'), false) AS pels
FROM spans JOIN elements USING (chrom)
WHERE start_pos > lo AND end_pos < hi
