-- The landed score files as typed rows with a variant id.
WITH
score_lines AS (
    SELECT string_split(l.line_text, chr(9)) AS f, string_split(h.line_text, chr(9)) AS names
    FROM landed_lines l JOIN landed_lines h USING (file_path)
    WHERE regexp_full_match(file_path, '[^/]+/missense/scores[.]tsv[.]gz')
      AND h.line_no = 4 AND l.line_no > 4
),
score_fields AS (
    SELECT [nullif(f[list_position(names, name)], '') FOR name IN wanted] AS f
    FROM (SELECT *, ['#CHROM', 'POS', 'REF', 'ALT', 'am_pathogenicity'] AS wanted FROM score_lines)
    WHERE len(f) = len(names) AND list_has_all(names, wanted)
),
score_rows AS (
    SELECT f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, f[3] AS ref_allele, f[4] AS alt_allele,
           TRY_CAST(f[5] AS DOUBLE) AS am_pathogenicity
    FROM score_fields
    WHERE (f[2] IS NULL OR regexp_full_match(f[2], '[0-9]{1,18}'))
      AND (f[5] IS NULL OR regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
)
SELECT *, chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id FROM score_rows
