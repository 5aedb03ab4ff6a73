-- The landed evidence files as typed rows.
WITH
evidence_lines AS (
    SELECT string_split(l.line_text, chr(9)) AS f, string_split(h.line_text, chr(9)) AS names
    FROM landed_lines l JOIN landed_lines h USING (file_path)
    WHERE regexp_full_match(file_path, '[^/]+/evidence/evidence[.]tsv')
      AND h.line_no = 1 AND l.line_no > 1
),
evidence_fields AS (
    SELECT nullif(f[list_position(names, 'rsid')], '') AS rsid,
           [lower(nullif(f[list_position(names, name)], ''))
            FOR name IN ['ChIP', 'Chromatin_accessibility', 'QTL', 'PWM', 'Footprint']] AS flags,
           nullif(f[list_position(names, 'ranking')], '') AS ranking,
           nullif(f[list_position(names, 'score')], '') AS score
    FROM evidence_lines WHERE len(f) = len(names)
),
evidence_rows AS (
    SELECT rsid, flags[1] = 'true' AS chip, flags[2] = 'true' AS chromatin_accessibility,
           flags[3] = 'true' AS qtl, flags[4] = 'true' AS pwm, flags[5] = 'true' AS footprint,
           ranking AS evidence_rank, TRY_CAST(score AS DOUBLE) AS evidence_score
    FROM evidence_fields
    WHERE len([flag FOR flag IN flags IF flag NOT IN ('true', 'false')]) = 0
      AND (score IS NULL OR regexp_full_match(score, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
)
SELECT * FROM evidence_rows
