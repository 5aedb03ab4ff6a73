-- The size and status of every present or required file.
WITH
present AS (
    SELECT file_path, count(line_text) AS lines, sum(strlen(line_text) + 1) AS bytes
    FROM landed_lines GROUP BY ALL
),
required AS (
    SELECT split_part(file_path, '/', 1) || '/' || unnest([
        'manifest/blocks.bed', 'conservation/RoCC.bed.gz', 'conservation/UCE.bed.gz',
        'elements/elements.bed', 'evidence/evidence.tsv', 'missense/scores.tsv.gz'
    ]) AS file_path
    FROM present WHERE contains(file_path, '/')
    UNION
    SELECT split_part(file_path, '/', 1) || '/fetal/' || split_part(file_path, '/', 3)
    FROM present WHERE regexp_full_match(file_path, '[^/]*/adult/[^/]*Fetal[^/]*[.]bed')
)
SELECT file_path, required.file_path IS NOT NULL AS is_required, coalesce(lines, 0) AS line_count,
       CAST(coalesce(bytes, 0) AS BIGINT) AS text_bytes,
       CASE WHEN lines IS NULL THEN 'missing' WHEN lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM present FULL JOIN required USING (file_path)
