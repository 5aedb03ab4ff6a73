-- The fixation index of each pair of populations in each block.
WITH
ids AS (
    SELECT DISTINCT * FROM (SELECT block_id, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
populations AS (
    SELECT variant_id, name[4:] AS population, max(value) AS frequency
    FROM (UNPIVOT allele_frequencies ON COLUMNS('^af_') INTO NAME name VALUE value)
    WHERE value BETWEEN 0 AND 1 AND NOT isnan(value) GROUP BY ALL
)
SELECT block_id, a.population AS pop_a, b.population AS pop_b, count(*) AS variant_ids,
       sum((a.frequency - b.frequency) ** 2)
           / nullif(sum(a.frequency * (1 - b.frequency) + b.frequency * (1 - a.frequency)), 0) AS fst
FROM ids JOIN populations a USING (variant_id) JOIN populations b USING (variant_id)
WHERE a.population < b.population GROUP BY ALL
