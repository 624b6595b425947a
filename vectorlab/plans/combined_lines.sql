-- Descriptor line p paired with metadata data line p of the same set.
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
descs AS (
    SELECT DISTINCT set_name, line_no AS row_id, line AS features FROM desc_lines
)
SELECT
    coalesce(d.set_name, m.set_name) AS set_name,
    CAST(coalesce(d.row_id, m.row_id) AS BIGINT) AS row_id,
    m.token,
    d.features,
    coalesce(m.token, 'null') || ',' || coalesce(d.features, 'null') AS out_line
FROM descs AS d
FULL OUTER JOIN data AS m ON d.set_name = m.set_name AND d.row_id = m.row_id
