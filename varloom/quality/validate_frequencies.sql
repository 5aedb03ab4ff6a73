-- A profile of each frequency column per chromosome.
WITH
cells AS (
    SELECT chrom, variant_id, column_name, value, value BETWEEN 0 AND 1 AND NOT isnan(value) AS valid
    FROM allele_frequencies
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (af, af_afr, af_amr, af_eas, af_eur, af_sas))
),
compared AS (
    SELECT *, count(DISTINCT value) FILTER (valid) OVER (PARTITION BY chrom, column_name, variant_id)
                  AS versions
    FROM cells
)
SELECT chrom, column_name, count(*) AS total_rows,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (isnan(value)) AS nan_values,
       count(*) FILTER (NOT valid AND NOT isnan(value)) AS out_of_range,
       count(*) FILTER (value = 0) AS zero_values,
       count(*) FILTER (valid AND value > 0) AS positive_values,
       avg(value) FILTER (valid) AS mean_value,
       count(DISTINCT variant_id) FILTER (versions > 1) AS conflicting_ids
FROM compared GROUP BY ALL
