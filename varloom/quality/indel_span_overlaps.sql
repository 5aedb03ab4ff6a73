-- Overlap counts over the whole of each longer ref_allele, and over its first base.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id, ref_allele FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT v.*, track, CAST(count(*) AS INT) AS span_count,
       CAST(count(*) FILTER (start_pos < pos AND pos <= end_pos) AS INT) AS anchor_count
FROM variants v JOIN track_intervals t
  ON t.chrom = v.chrom AND start_pos < pos - 1 + length(ref_allele) AND pos - 1 < end_pos
WHERE length(ref_allele) > 1 AND start_pos < end_pos
GROUP BY ALL
