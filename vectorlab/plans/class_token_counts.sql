-- Raw class tokens per (source, set) with the label each receives.
WITH lines AS (
    SELECT DISTINCT set_name, line_no, line FROM meta_lines
),
data AS (
    SELECT
        set_name,
        row_number() OVER (PARTITION BY set_name ORDER BY line_no) - 1 AS row_id,
        line_no,
        line,
        CASE WHEN len(string_split(line, ',')) >= 2 THEN string_split(line, ',')[2] END AS token
    FROM lines
    WHERE NOT starts_with(line, '#Idx,')
),
labs AS (
    SELECT set_name, split_part(line, ',', 1) AS token
    FROM (SELECT DISTINCT set_name, line_no, line FROM labelled_lines)
    WHERE contains(line, ',')
)
SELECT 'meta' AS source, set_name, token, count(*) AS n_lines,
       CASE WHEN token = 'm' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM data GROUP BY set_name, token
UNION ALL
SELECT 'labelled' AS source, set_name, token, count(*) AS n_lines,
       CASE WHEN token = 'm' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM labs GROUP BY set_name, token
