-- The landed element files as typed rows.
WITH
element_lines AS (
    SELECT string_split(line_text, chr(9)) AS f
    FROM landed_lines WHERE regexp_full_match(file_path, '[^/]+/elements/elements[.]bed')
),
element_rows AS (
    SELECT f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS start_pos, TRY_CAST(f[3] AS BIGINT) AS end_pos,
           nullif(f[4], '') AS accession1, nullif(f[5], '') AS accession2, nullif(f[6], '') AS ccre_label
    FROM element_lines
    WHERE len(f) = 6 AND f[1] <> '' AND start_pos < end_pos
      AND regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}')
)
SELECT * FROM element_rows
