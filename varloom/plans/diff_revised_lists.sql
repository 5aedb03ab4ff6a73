-- What each block's newest revision adds and removes.
WITH
newest AS (SELECT block_id, max(revision_id) AS revision_id FROM list_revisions GROUP BY ALL),
revised AS (
    SELECT block_id, chrom, pos, variant_id, ref_allele, alt_allele, revision_id
    FROM list_revisions JOIN newest USING (block_id, revision_id)
),
original AS (SELECT * FROM block_variants JOIN newest USING (block_id)),
changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM revised EXCEPT FROM original)
    UNION ALL
    SELECT *, 'removed' FROM (FROM original EXCEPT FROM revised)
)
SELECT * FROM changes WHERE COLUMNS(*) IS NOT NULL
