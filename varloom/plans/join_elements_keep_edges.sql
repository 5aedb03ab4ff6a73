-- List rows with each covering element.
WITH
elements AS (
    SELECT chrom, start_pos, end_pos, list(ccre_label) AS labels
    FROM regulatory_elements WHERE chrom IS NOT NULL AND start_pos < end_pos GROUP BY ALL
)
SELECT v.*, e.start_pos AS element_start, e.end_pos AS element_end,
       coalesce(list_contains(labels, 'CA'), false) AS ca,
       coalesce(list_contains(labels, 'CA-CTCF'), false) AS ca_ctcf,
       coalesce(list_contains(labels, 'CA-H3K4me3'), false) AS ca_h3k4me3,
       coalesce(list_contains(labels, 'CA-TF'), false) AS ca_tf,
       coalesce(list_contains(labels, 'PLS'), false) AS pls,
       coalesce(list_contains(labels, 'TF'), false) AS tf,
       coalesce(list_contains(labels, 'dELS'), false) AS dels,
       coalesce(list_contains(labels, 'pELS'), false) AS pels
FROM block_variants v
LEFT JOIN elements e ON e.chrom = v.chrom AND e.start_pos < v.pos AND v.pos <= e.end_pos
