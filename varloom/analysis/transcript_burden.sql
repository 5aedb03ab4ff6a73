-- Possible and observed substitutions per transcript.
WITH
frequencies AS (
    SELECT variant_id, max(af) FILTER (af BETWEEN 0 AND 1 AND NOT isnan(af)) AS af
    FROM allele_frequencies GROUP BY ALL
),
substitutions AS (
    SELECT transcript_id, chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id,
           max(am_pathogenicity) AS score
    FROM missense_scores
    WHERE am_pathogenicity BETWEEN 0 AND 1 AND NOT isnan(am_pathogenicity)
      AND transcript_id IS NOT NULL AND variant_id IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, variant_id IN (SELECT variant_id FROM block_variants) AS seen FROM substitutions
)
SELECT transcript_id, count(*) AS possible, count(*) FILTER (seen) AS observed,
       avg(score) AS mean_possible, avg(score) FILTER (seen) AS mean_observed,
       coalesce(sum(score * coalesce(af, 1e-7)) FILTER (seen), 0) AS burden
FROM marked LEFT JOIN frequencies USING (variant_id) GROUP BY ALL
