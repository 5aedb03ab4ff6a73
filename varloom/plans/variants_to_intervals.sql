-- Listed variants as one-base intervals.
WITH
listed AS (
    SELECT * FROM block_variants
    WHERE COLUMNS(*) IS NOT NULL AND pos >= 1
      AND block_id IN (SELECT chrom || '_' || start_pos || '_' || end_pos FROM ld_blocks)
)
SELECT block_id, chrom, pos - 1 AS start_pos, pos AS end_pos, variant_id, ref_allele, alt_allele
FROM listed
