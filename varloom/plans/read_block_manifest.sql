-- The distinct blocks of all landed manifests, and whether each has a list file.
WITH
manifest_lines AS (
    SELECT string_split(l.line_text, chr(9)) AS f, string_split(h.line_text, chr(9)) AS names
    FROM landed_lines l JOIN landed_lines h USING (file_path)
    WHERE regexp_full_match(file_path, '[^/]+/manifest/blocks[.]bed')
      AND h.line_no = 1 AND l.line_no > 1
),
manifest_fields AS (
    SELECT f[list_position(names, 'chr')] AS chrom, f[list_position(names, 'start')] AS lo,
           f[list_position(names, 'end')] AS hi
    FROM manifest_lines WHERE len(f) = len(names)
),
manifest AS (
    SELECT DISTINCT chrom, TRY_CAST(lo AS BIGINT) AS start_pos, TRY_CAST(hi AS BIGINT) AS end_pos
    FROM manifest_fields
    WHERE chrom <> '' AND regexp_full_match(lo, '[0-9]{1,18}') AND regexp_full_match(hi, '[0-9]{1,18}')
      AND start_pos < end_pos
),
blocks AS (SELECT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM manifest)
SELECT *, block_id IN (
    SELECT split_part(file_path, '/', 3) FROM landed_lines
    WHERE regexp_full_match(file_path, '[^/]+/lists/[^/]+/variant_list[.]tsv')
) AS has_list
FROM blocks
