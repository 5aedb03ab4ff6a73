-- Every scored substitution's rank from the top, and that rank on the Phred scale.
WITH
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id,
           max(am_pathogenicity) AS am_pathogenicity
    FROM missense_scores WHERE am_pathogenicity BETWEEN 0 AND 1 AND NOT isnan(am_pathogenicity)
    GROUP BY ALL
)
SELECT *, count(*) OVER (ORDER BY am_pathogenicity DESC) AS score_rank,
       10 * log10(count(*) OVER () / score_rank) AS phred
FROM scores WHERE variant_id IS NOT NULL
