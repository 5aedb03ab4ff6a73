-- List rows with the population frequencies of every matching row.
SELECT v.*,
       CAST(coalesce(af_afr, 1e-7) AS FLOAT) AS af_afr,
       CAST(coalesce(af_amr, 1e-7) AS FLOAT) AS af_amr,
       CAST(coalesce(af_eas, 1e-7) AS FLOAT) AS af_eas,
       CAST(coalesce(af_eur, 1e-7) AS FLOAT) AS af_eur,
       CAST(coalesce(af_sas, 1e-7) AS FLOAT) AS af_sas
FROM block_variants v LEFT JOIN allele_frequencies USING (variant_id)
