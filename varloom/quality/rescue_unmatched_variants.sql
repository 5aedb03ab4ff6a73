-- Unmatched variants looked up again after tidying, which drops one character at a time.
WITH RECURSIVE
variants AS (
    SELECT DISTINCT * FROM (SELECT chrom, pos, variant_id, ref_allele, alt_allele FROM block_variants)
    WHERE COLUMNS(*) IS NOT NULL
),
frequencies AS (
    SELECT variant_id, max(af) FILTER (af BETWEEN 0 AND 1 AND NOT isnan(af)) AS af
    FROM allele_frequencies GROUP BY ALL
),
tidying AS (
    SELECT *, pos AS shifted,
           translate(ref_allele, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS r,
           translate(alt_allele, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM variants ANTI JOIN frequencies USING (variant_id)
    UNION ALL
    SELECT chrom, pos, variant_id, ref_allele, alt_allele, shifted + if(r[-1] = a[-1], 0, 1),
           if(r[-1] = a[-1], r[:-2], r[2:]), if(r[-1] = a[-1], a[:-2], a[2:])
    FROM tidying WHERE length(r) > 1 AND length(a) > 1 AND (r[-1] = a[-1] OR r[1] = a[1])
),
tidied AS (
    SELECT *, if(chrom LIKE 'chr%', '', 'chr') || chrom || '_' || shifted || '_' AS site
    FROM tidying WHERE NOT (length(r) > 1 AND length(a) > 1 AND (r[-1] = a[-1] OR r[1] = a[1]))
)
SELECT chrom, pos, v.variant_id, ref_allele, alt_allele, site || r || '_' || a AS clean_id,
       CASE WHEN same.variant_id IS NOT NULL THEN 'cleaned'
            WHEN other.variant_id IS NOT NULL THEN 'swapped' ELSE 'none' END AS match_kind,
       coalesce(same.variant_id, other.variant_id) AS matched_id,
       if(same.variant_id IS NOT NULL, same.af, 1 - other.af) AS af
FROM tidied v
LEFT JOIN frequencies same ON same.variant_id = site || r || '_' || a
LEFT JOIN frequencies other ON other.variant_id = site || a || '_' || r
