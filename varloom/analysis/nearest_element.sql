-- Each site's nearest element, found by measuring every element of its chromosome.
WITH
sites AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
distances AS (
    SELECT s.chrom, pos, start_pos, end_pos, ccre_label,
           CASE WHEN pos <= start_pos THEN start_pos - pos + 1 WHEN pos <= end_pos THEN 0
                ELSE pos - end_pos END AS distance
    FROM sites s LEFT JOIN regulatory_elements e ON e.chrom = s.chrom AND start_pos < end_pos
)
SELECT chrom, pos, min([distance, start_pos, end_pos])[2] AS element_start,
       min([distance, start_pos, end_pos])[3] AS element_end, min(distance) AS element_distance,
       min(distance) FILTER (ccre_label = 'PLS') AS promoter_distance
FROM distances GROUP BY chrom, pos
