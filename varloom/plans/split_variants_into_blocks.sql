-- Each distinct variant with the first manifest block that holds its position.
WITH
blocks AS (SELECT DISTINCT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM ld_blocks),
variants AS (
    SELECT chrom, pos, variant_id, ref_allele, alt_allele, list(DISTINCT block_id) AS filed_under
    FROM block_variants WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
homed AS (
    SELECT v.*, first(b.block_id ORDER BY b.start_pos, b.end_pos) AS home_block
    FROM variants v LEFT JOIN blocks b ON b.chrom = v.chrom AND b.start_pos < v.pos AND v.pos <= b.end_pos
    GROUP BY ALL
)
SELECT * EXCLUDE (filed_under), CAST(len(filed_under) AS INT) AS folders,
       home_block IS NULL OR filed_under <> [home_block] AS misfiled
FROM homed
