-- Each distinct variant with its combined annotations.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
context AS (
    SELECT s.chrom, s.pos,
        count(DISTINCT t.track) FILTER (t.track IN (SELECT track FROM cell_types)) AS open_cell_types,
        count(*) FILTER (t.track = 'RoCC') > 0 AS in_rocc,
        count(*) FILTER (t.track = 'UCE') > 0 AS in_uce
    FROM (SELECT DISTINCT chrom, pos FROM variants) s
    LEFT JOIN track_intervals t ON t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY ALL
),
site_labels AS (
    SELECT s.chrom, s.pos, list(e.ccre_label) AS labels
    FROM (SELECT DISTINCT chrom, pos FROM variants) s
    JOIN regulatory_elements e ON e.chrom = s.chrom AND e.start_pos < s.pos AND s.pos <= e.end_pos
    GROUP BY ALL
),
frequencies AS (
    SELECT variant_id,
           max(af_afr) FILTER (af_afr BETWEEN 0 AND 1 AND NOT isnan(af_afr)) AS af_afr,
           max(af_amr) FILTER (af_amr BETWEEN 0 AND 1 AND NOT isnan(af_amr)) AS af_amr,
           max(af_eas) FILTER (af_eas BETWEEN 0 AND 1 AND NOT isnan(af_eas)) AS af_eas,
           max(af_eur) FILTER (af_eur BETWEEN 0 AND 1 AND NOT isnan(af_eur)) AS af_eur,
           max(af_sas) FILTER (af_sas BETWEEN 0 AND 1 AND NOT isnan(af_sas)) AS af_sas
    FROM allele_frequencies GROUP BY ALL
),
evidence AS (
    SELECT variant_id, bool_or(COLUMNS('^(chip|chromatin_accessibility|qtl|pwm)$'))
    FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid) GROUP BY variant_id
),
scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id,
           max(am_pathogenicity) AS am_pathogenicity
    FROM missense_scores WHERE am_pathogenicity BETWEEN 0 AND 1 AND NOT isnan(am_pathogenicity)
    GROUP BY ALL
)
SELECT v.*, CAST(open_cell_types AS INT) AS open_cell_types, in_rocc, in_uce,
       CAST(coalesce(af_afr, 1e-7) AS FLOAT) AS af_afr,
       CAST(coalesce(af_amr, 1e-7) AS FLOAT) AS af_amr,
       CAST(coalesce(af_eas, 1e-7) AS FLOAT) AS af_eas,
       CAST(coalesce(af_eur, 1e-7) AS FLOAT) AS af_eur,
       CAST(coalesce(af_sas, 1e-7) AS FLOAT) AS af_sas,
       coalesce(chip, false) AS chip,
       coalesce(chromatin_accessibility, false) AS chromatin_accessibility,
       coalesce(qtl, false) AS qtl,
       coalesce(pwm, false) AS pwm,
       coalesce(am_pathogenicity, 0) AS am_pathogenicity,
       coalesce(list_contains(labels, 'CA'), false) AS ca,
       coalesce(list_contains(labels, 'CA-CTCF'), false) AS ca_ctcf,
       coalesce(list_contains(labels, 'CA-H3K4me3'), false) AS ca_h3k4me3,
       coalesce(list_contains(labels, 'CA-TF'), false) AS ca_tf,
       coalesce(list_contains(labels, 'PLS'), false) AS pls,
       coalesce(list_contains(labels, 'TF'), false) AS tf,
       coalesce(list_contains(labels, 'dELS'), false) AS dels,
       coalesce(list_contains(labels, 'pELS'), false) AS pels
FROM variants v JOIN context USING (chrom, pos) LEFT JOIN site_labels USING (chrom, pos)
LEFT JOIN frequencies USING (variant_id) LEFT JOIN evidence USING (variant_id)
LEFT JOIN scores USING (variant_id)
