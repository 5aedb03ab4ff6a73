-- The distinct faulty list rows with all their faults.
WITH
blocks AS (SELECT DISTINCT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM ld_blocks),
tallied AS (SELECT *, count(*) AS copies FROM block_variants GROUP BY ALL),
described AS (
    SELECT *, chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS usual_id,
           usual_id IS NOT NULL AND variant_id IS NOT NULL AS complete
    FROM tallied
),
checked AS (
    SELECT v.* EXCLUDE (usual_id, complete), concat_ws(',',
        CASE WHEN NOT complete THEN 'missing_field' END,
        CASE WHEN complete AND pos < 1 THEN 'bad_position' END,
        CASE WHEN b.block_id IS NULL THEN 'unlisted_block' END,
        CASE WHEN complete AND NOT (b.chrom = v.chrom AND b.start_pos < v.pos AND v.pos <= b.end_pos)
             THEN 'outside_block' END,
        CASE WHEN complete AND NOT (regexp_full_match(ref_allele, '[ACGT]+')
                  AND regexp_full_match(alt_allele, '[ACGT]+') AND ref_allele <> alt_allele)
             THEN 'bad_allele' END,
        CASE WHEN complete AND variant_id <> usual_id THEN 'id_mismatch' END,
        CASE WHEN complete AND EXISTS (
            SELECT 1 FROM block_variants o
            WHERE o.block_id <> v.block_id AND o.chrom = v.chrom AND o.pos = v.pos
              AND o.variant_id = v.variant_id AND o.ref_allele = v.ref_allele
              AND o.alt_allele = v.alt_allele
        ) THEN 'several_blocks' END,
        CASE WHEN copies > 1 THEN 'repeated' END) AS faults
    FROM described v LEFT JOIN blocks b ON b.block_id = v.block_id
)
SELECT * FROM checked WHERE faults <> ''
