-- The variants for which some source has several answers.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
evidence AS (SELECT * FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid)),
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id, am_pathogenicity
    FROM missense_scores
),
versions AS (
    SELECT v.*,
        (SELECT count(DISTINCT f) FROM allele_frequencies f
         WHERE f.variant_id = v.variant_id)::INT AS frequency_versions,
        (SELECT count(DISTINCT (chip IS TRUE, chromatin_accessibility IS TRUE, qtl IS TRUE, pwm IS TRUE))
         FROM evidence e WHERE e.variant_id = v.variant_id)::INT AS evidence_versions,
        (SELECT count(DISTINCT coalesce(am_pathogenicity, 0)) FROM scores s
         WHERE s.variant_id = v.variant_id)::INT AS score_versions,
        (SELECT count(DISTINCT (start_pos, end_pos)) FROM regulatory_elements e
         WHERE e.chrom = v.chrom AND e.start_pos < v.pos AND v.pos <= e.end_pos)::INT AS covering_elements
    FROM variants v
)
SELECT * FROM versions
WHERE greatest(frequency_versions, evidence_versions, score_versions, covering_elements) > 1
