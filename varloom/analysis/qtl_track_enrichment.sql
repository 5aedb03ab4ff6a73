-- Each track's log odds ratio for trait-linked variants, recomputed without each block in turn.
WITH
variants AS (
    SELECT DISTINCT * FROM (SELECT block_id, chrom, pos, variant_id FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
hits AS (
    SELECT DISTINCT t.track, v.*
    FROM variants v JOIN track_intervals t
      ON t.chrom = v.chrom AND t.start_pos < v.pos AND v.pos <= t.end_pos
),
evidence AS (
    SELECT variant_id, bool_or(COLUMNS('^(chip|chromatin_accessibility|qtl|pwm)$'))
    FROM regulatory_evidence JOIN rsid_crosswalk USING (rsid) GROUP BY variant_id
),
cells AS (
    SELECT t.track, v.block_id,
           count(*) FILTER (qtl IS TRUE AND h.track IS NOT NULL) AS a,
           count(*) FILTER (qtl IS NOT TRUE AND h.track IS NOT NULL) AS b,
           count(*) FILTER (qtl IS TRUE AND h.track IS NULL) AS c,
           count(*) FILTER (qtl IS NOT TRUE AND h.track IS NULL) AS d
    FROM variants v LEFT JOIN evidence USING (variant_id)
    JOIN (SELECT DISTINCT track FROM hits) t ON true
    LEFT JOIN hits h ON h.track = t.track AND h.block_id = v.block_id AND h.chrom = v.chrom
        AND h.pos = v.pos AND h.variant_id = v.variant_id
    GROUP BY ALL
),
totals AS (
    SELECT track, sum(a) AS ta, sum(b) AS tb, sum(c) AS tc, sum(d) AS td FROM cells GROUP BY ALL
),
left_out AS (
    SELECT *, ln((ta - a + 5e-1) * (td - d + 5e-1) / ((tb - b + 5e-1) * (tc - c + 5e-1))) AS estimate,
           avg(estimate) OVER (PARTITION BY track) AS mean_estimate
    FROM cells JOIN totals USING (track)
)
SELECT track, ta::BIGINT AS positive_in, tb::BIGINT AS negative_in,
       tc::BIGINT AS positive_out, td::BIGINT AS negative_out,
       ln((ta + 5e-1) * (td + 5e-1) / ((tb + 5e-1) * (tc + 5e-1))) AS log_odds,
       sqrt((count(*) - 1) / count(*) * sum((estimate - mean_estimate) ** 2)) AS std_error
FROM left_out GROUP BY track, ta, tb, tc, td
