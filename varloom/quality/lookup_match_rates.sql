-- How many of each block's variant ids each lookup knows.
WITH
evidence AS (SELECT * FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid)),
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id, am_pathogenicity
    FROM missense_scores
),
known AS (
    SELECT DISTINCT block_id, variant_id,
        EXISTS (FROM allele_frequencies f WHERE f.variant_id = v.variant_id) AS frequency,
        EXISTS (FROM rsid_crosswalk c WHERE c.variant_id = v.variant_id AND c.rsid IS NOT NULL) AS named,
        EXISTS (FROM evidence e WHERE e.variant_id = v.variant_id) AS tested,
        EXISTS (FROM scores s WHERE s.variant_id = v.variant_id) AS scored
    FROM block_variants v
)
SELECT block_id, count(variant_id) AS variant_ids,
       count(*) FILTER (frequency) AS with_frequency, count(*) FILTER (named) AS with_rsid,
       count(*) FILTER (tested) AS with_evidence, count(*) FILTER (scored) AS with_score,
       count(variant_id) FILTER (NOT (frequency OR named OR tested OR scored)) AS with_nothing,
       with_frequency / nullif(variant_ids, 0) AS frequency_rate
FROM known GROUP BY block_id
