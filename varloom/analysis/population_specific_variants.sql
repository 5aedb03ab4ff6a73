-- Listed ids that are common in one population and nearly absent from the other four.
WITH
populations AS (
    SELECT variant_id, name[4:] AS population, max(value) AS frequency
    FROM (UNPIVOT allele_frequencies ON COLUMNS('^af_') INTO NAME name VALUE value)
    WHERE value BETWEEN 0 AND 1 AND NOT isnan(value) GROUP BY ALL
)
SELECT variant_id, own.population, own.frequency AS own_frequency,
       max(other.frequency) AS highest_other
FROM populations own JOIN populations other USING (variant_id)
WHERE own.frequency >= 5e-2 AND other.frequency < 5e-3
  AND variant_id IN (SELECT variant_id FROM block_variants)
GROUP BY ALL HAVING count(*) = 4
