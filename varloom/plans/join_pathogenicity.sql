-- List rows with every score of their variant id.
WITH
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id, am_pathogenicity
    FROM missense_scores
)
SELECT v.*, coalesce(am_pathogenicity, 0) AS am_pathogenicity
FROM block_variants v LEFT JOIN scores USING (variant_id)
