-- Distinct lines per (table, set, UTC hour of load time); untimed rows are not counted.
WITH all_lines AS (
    SELECT 'desc_lines' AS source, set_name, line_no, loaded_at FROM desc_lines
    UNION ALL SELECT 'meta_lines', set_name, line_no, loaded_at FROM meta_lines
    UNION ALL SELECT 'pca_lines', set_name, line_no, loaded_at FROM pca_lines
    UNION ALL SELECT 'labelled_lines', set_name, line_no, loaded_at FROM labelled_lines
)
SELECT source, set_name, date_trunc('hour', loaded_at) AS window_start,
       count(DISTINCT line_no) AS n_lines
FROM all_lines
WHERE loaded_at IS NOT NULL
GROUP BY source, set_name, date_trunc('hour', loaded_at)
