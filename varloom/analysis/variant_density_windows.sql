-- Distinct changes by kind in windows of 100,000 bases.
WITH
spelled AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, ref_allele, alt_allele FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
changes AS (
    SELECT DISTINCT chrom, pos,
           translate(ref_allele, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS r,
           translate(alt_allele, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM spelled WHERE pos >= 1
)
SELECT chrom, (pos - 1) // 100000 * 100000 AS window_start, count(*) AS variants,
       count(*) FILTER (r || '>' || a IN ('A>G', 'G>A', 'C>T', 'T>C')) AS transitions,
       count(*) FILTER (regexp_full_match(r || '>' || a, '[AG]>[CT]|[CT]>[AG]')) AS transversions,
       count(*) FILTER (length(r) <> length(a) AND regexp_full_match(r || '>' || a, '[ACGT]+>[ACGT]+'))
           AS indels,
       transitions / nullif(transversions, 0) AS ts_tv
FROM changes GROUP BY chrom, window_start
