-- The whole annotation, with its inputs parsed from the landed text.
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
blocks AS (SELECT chrom || '_' || start_pos || '_' || end_pos AS block_id, * FROM manifest),
list_lines AS (
    SELECT split_part(file_path, '/', 3) AS block_id, regexp_extract_all(line_text, '[^ \t]+') AS f
    FROM landed_lines
    WHERE regexp_full_match(file_path, '[^/]+/lists/[^/]+/variant_list[.]tsv') AND line_no > 1
),
lists AS (
    SELECT block_id, f[1] AS chrom, TRY_CAST(f[2] AS BIGINT) AS pos, f[3] AS variant_id,
           f[4] AS ref_allele, f[5] AS alt_allele
    FROM list_lines WHERE len(f) >= 5 AND regexp_full_match(f[2], '[0-9]{1,18}') AND pos >= 1
),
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
),
cell_names AS (SELECT DISTINCT track FROM adult_files),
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
),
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
),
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
),
taken AS (
    SELECT v.*, b.chrom AS block_chrom,
           min(pos - 1) OVER (PARTITION BY block_id, v.chrom) AS lo,
           max(pos) OVER (PARTITION BY block_id, v.chrom) AS hi
    FROM lists v JOIN blocks b USING (block_id)
),
frequencies AS (
    SELECT variant_id, chrom, ac, an, af, CAST(COLUMNS('af_') AS FLOAT) FROM allele_frequencies
),
keyed_evidence AS (SELECT * FROM evidence_rows JOIN rsid_crosswalk USING (rsid)),
keyed_scores AS (
    SELECT chrom || '_' || pos || '_' || ref_allele || '_' || alt_allele AS variant_id, am_pathogenicity
    FROM score_rows
),
elements AS (
    SELECT chrom, start_pos, end_pos, list_sort(list_distinct(list(ccre_label))) AS labels
    FROM element_rows GROUP BY ALL
),
collapsed AS (
    SELECT DISTINCT
        v.block_id, v.chrom, v.pos - 1 AS start_pos, v.pos AS end_pos,
        v.variant_id, v.ref_allele, v.alt_allele,
        coalesce(f.af_afr, CAST(1e-7 AS FLOAT)) AS af_afr,
        coalesce(f.af_amr, CAST(1e-7 AS FLOAT)) AS af_amr,
        coalesce(f.af_eas, CAST(1e-7 AS FLOAT)) AS af_eas,
        coalesce(f.af_eur, CAST(1e-7 AS FLOAT)) AS af_eur,
        coalesce(f.af_sas, CAST(1e-7 AS FLOAT)) AS af_sas,
        coalesce(r.chip, false) AS chip,
        coalesce(r.chromatin_accessibility, false) AS chromatin_accessibility,
        coalesce(r.qtl, false) AS qtl,
        coalesce(r.pwm, false) AS pwm,
        coalesce(s.am_pathogenicity, 0) AS am_pathogenicity,
        (f.ac, f.an, f.af, coalesce(f.maf_eur, CAST(1e-7 AS FLOAT))) AS unreported,
        coalesce(e.labels, []) AS labels
    FROM taken v
    LEFT JOIN frequencies f ON f.variant_id = v.variant_id AND f.chrom = v.block_chrom
    LEFT JOIN keyed_evidence r ON r.variant_id = v.variant_id
    LEFT JOIN keyed_scores s ON s.variant_id = v.variant_id
    LEFT JOIN elements e ON e.chrom = v.chrom AND e.start_pos < v.pos AND v.pos <= e.end_pos
        AND e.start_pos > v.lo AND e.end_pos < v.hi
),
enriched AS (
    SELECT * EXCLUDE (unreported, labels),
        coalesce(list_contains(labels, 'CA'), false) AS ca,
        coalesce(list_contains(labels, 'CA-CTCF'), false) AS ca_ctcf,
        coalesce(list_contains(labels, 'CA-H3K4me3'), false) AS ca_h3k4me3,
        coalesce(list_contains(labels, 'CA-TF'), false) AS ca_tf,
        coalesce(list_contains(labels, 'PLS'), false) AS pls,
        coalesce(list_contains(labels, 'TF'), false) AS tf,
        coalesce(list_contains(labels, 'dELS'), false) AS dels,
        coalesce(list_contains(labels, 'pELS'), false) AS pels
    FROM collapsed
),
covering AS (
    SELECT s.chrom, s.pos, list(t.track) AS tracks
    FROM (SELECT DISTINCT chrom, pos FROM taken) s
    LEFT JOIN intervals t ON t.chrom = s.chrom AND t.start_pos < s.pos AND s.pos <= t.end_pos
    GROUP BY ALL
),
counts AS (
    SELECT chrom, pos,
        [CAST(len([t FOR t IN tracks IF t = cell]) AS INT) FOR cell IN cells] AS cell_counts,
        CAST(len([t FOR t IN tracks IF t = 'RoCC']) AS INT) AS rocc,
        CAST(len([t FOR t IN tracks IF t = 'UCE']) AS INT) AS uce
    FROM (
        SELECT *, (SELECT coalesce(list(track ORDER BY track), []) FROM cell_names) AS cells
        FROM covering
    )
)
SELECT e.chrom, start_pos, end_pos, variant_id, ref_allele, alt_allele, cell_counts, rocc, uce,
       e.* EXCLUDE (block_id, chrom, start_pos, end_pos, variant_id, ref_allele, alt_allele)
FROM enriched e JOIN counts c ON c.chrom = e.chrom AND c.pos = e.end_pos
