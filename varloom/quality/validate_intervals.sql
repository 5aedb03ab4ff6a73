-- The sound, repeated and faulty intervals of each source.
WITH
intervals AS (
    SELECT 'track:' || track AS source_name, chrom, start_pos, end_pos FROM track_intervals
    UNION ALL
    SELECT 'elements', chrom, start_pos, end_pos FROM regulatory_elements
),
classed AS (
    SELECT *, CASE WHEN chrom IS NULL OR start_pos IS NULL OR end_pos IS NULL THEN 'null'
                   WHEN start_pos < 0 OR end_pos <= start_pos THEN 'bad_range'
                   WHEN chrom NOT IN (SELECT chrom FROM ld_blocks) THEN 'foreign'
                   ELSE 'sound' END AS class
    FROM intervals
),
sources AS (
    SELECT source_name FROM intervals
    UNION SELECT 'track:' || track FROM cell_types
    UNION SELECT 'elements'
)
SELECT source_name, count(class) AS total_rows,
       count(*) FILTER (class = 'null') AS null_rows,
       count(*) FILTER (class = 'bad_range') AS bad_range_rows,
       count(*) FILTER (class = 'foreign') AS foreign_rows,
       count(*) FILTER (class = 'sound') AS sound_rows,
       sound_rows - count(DISTINCT (chrom, start_pos, end_pos)) FILTER (class = 'sound')
           AS repeated_rows,
       max(end_pos - start_pos) FILTER (class = 'sound') AS longest
FROM sources LEFT JOIN classed USING (source_name) GROUP BY source_name
