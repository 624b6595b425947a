-- Per (table, set): stored rows, distinct positions, copies and load-time range.
SELECT
    'desc_lines' AS source,
    set_name,
    count(*) AS n_rows,
    count(DISTINCT line_no) AS n_lines,
    count(*) - count(DISTINCT line_no) AS n_copies,
    count(*) FILTER (WHERE loaded_at IS NULL) AS n_null_time,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded,
    max(line_no) AS max_line_no
FROM desc_lines
GROUP BY set_name
UNION ALL
SELECT
    'meta_lines' AS source,
    set_name,
    count(*) AS n_rows,
    count(DISTINCT line_no) AS n_lines,
    count(*) - count(DISTINCT line_no) AS n_copies,
    count(*) FILTER (WHERE loaded_at IS NULL) AS n_null_time,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded,
    max(line_no) AS max_line_no
FROM meta_lines
GROUP BY set_name
UNION ALL
SELECT
    'pca_lines' AS source,
    set_name,
    count(*) AS n_rows,
    count(DISTINCT line_no) AS n_lines,
    count(*) - count(DISTINCT line_no) AS n_copies,
    count(*) FILTER (WHERE loaded_at IS NULL) AS n_null_time,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded,
    max(line_no) AS max_line_no
FROM pca_lines
GROUP BY set_name
UNION ALL
SELECT
    'labelled_lines' AS source,
    set_name,
    count(*) AS n_rows,
    count(DISTINCT line_no) AS n_lines,
    count(*) - count(DISTINCT line_no) AS n_copies,
    count(*) FILTER (WHERE loaded_at IS NULL) AS n_null_time,
    min(loaded_at) AS first_loaded,
    max(loaded_at) AS last_loaded,
    max(line_no) AS max_line_no
FROM labelled_lines
GROUP BY set_name
