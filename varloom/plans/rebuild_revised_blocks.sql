-- The overlap totals of each manifest block's current list.
WITH
blocks AS (SELECT DISTINCT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM ld_blocks),
newest AS (SELECT block_id, max(revision_id) AS revision_id FROM list_revisions GROUP BY ALL),
lists AS (
    SELECT DISTINCT block_id, revision_id, chrom, pos, variant_id, ref_allele, alt_allele
    FROM list_revisions JOIN newest USING (block_id, revision_id)
    UNION ALL
    SELECT block_id, NULL, chrom, pos, variant_id, ref_allele, alt_allele
    FROM block_variants WHERE block_id NOT IN (SELECT block_id FROM newest)
),
current_rows AS (
    SELECT * FROM lists
    WHERE pos >= 1 AND chrom || variant_id || ref_allele || alt_allele IS NOT NULL
      AND block_id IN (SELECT block_id FROM blocks)
),
totals AS (
    SELECT s.chrom, s.pos,
        CAST(count(*) FILTER (t.track IN (SELECT track FROM cell_types)) AS INT) AS cell_total,
        CAST(count(*) FILTER (t.track = 'RoCC') AS INT) AS rocc,
        CAST(count(*) FILTER (t.track = 'UCE') AS INT) AS uce
    FROM (SELECT DISTINCT chrom, pos FROM current_rows) s
    LEFT JOIN track_intervals t ON t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY ALL
)
SELECT * FROM current_rows JOIN totals USING (chrom, pos)
