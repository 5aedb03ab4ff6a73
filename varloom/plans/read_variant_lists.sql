-- The landed variant lists as one-base intervals.
WITH
list_lines AS (
    SELECT split_part(file_path, '/', 3) AS block_id, regexp_extract_all(line_text, '[^ \t]+') AS f
    FROM landed_lines
    WHERE regexp_full_match(file_path, '[^/]+/lists/[^/]+/variant_list[.]tsv') AND line_no > 1
),
lists AS (
    SELECT block_id, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, f[3] AS variant_id,
           f[4] AS ref_allele, f[5] AS alt_allele
    FROM list_lines WHERE len(f) >= 5 AND regexp_full_match(f[2], '[0-9]{1,18}') AND pos >= 1
)
SELECT block_id, chrom, pos - 1 AS start_pos, pos AS end_pos, variant_id, ref_allele, alt_allele
FROM lists
