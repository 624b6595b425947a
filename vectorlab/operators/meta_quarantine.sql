-- Metadata data lines without a class field (no comma); they keep their number.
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
)
SELECT set_name, CAST(row_id AS BIGINT) AS row_id, line_no, line
FROM data
WHERE NOT contains(line, ',')
