-- The intervals of the landed track files, with fetal names read from the fetal folder.
WITH
adult_files AS (
    SELECT DISTINCT split_part(file_path, '/', 1) AS delivery, split_part(file_path, '/', 3)[:-5] AS track
    FROM landed_lines WHERE regexp_full_match(file_path, '[^/]+/adult/[^/]+[.]bed')
),
track_files AS (
    SELECT track,
           delivery || if(contains(track, 'Fetal'), '/fetal/', '/adult/') || track || '.bed' AS file_path
    FROM adult_files
    UNION
    SELECT split_part(file_path, '/', 3)[:-8], file_path
    FROM landed_lines WHERE regexp_full_match(file_path, '[^/]+/conservation/(RoCC|UCE)[.]bed[.]gz')
),
track_lines AS (
    SELECT track, string_split(line_text, chr(9)) AS f
    FROM landed_lines JOIN track_files USING (file_path)
    WHERE NOT (line_text LIKE '#%' OR line_text LIKE 'track%' OR line_text LIKE 'browser%')
),
intervals AS (
    SELECT track, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS start_pos, TRY_CAST(f[3] AS BIGINT) AS end_pos
    FROM track_lines
    WHERE f[1] <> '' AND start_pos < end_pos
      AND regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}')
)
SELECT * FROM intervals
