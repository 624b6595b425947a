-- Parsing lines per (source, set, field count), marking each set's chosen width.
WITH desc_part AS (
    SELECT * FROM (WITH lines AS (
    SELECT DISTINCT set_name, line_no, line FROM desc_lines
),
parsed AS (
    SELECT
        set_name,
        line_no AS row_id,
        line,
        regexp_replace(line, ',+$', '') AS body,
        regexp_replace(line, '[,\s]+$', '') = '' AS blank
    FROM lines
),
checked AS (
    SELECT
        *,
        NOT blank AND regexp_full_match(body, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*(,\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*)*') AS ok,
        len(string_split(body, ',')) AS n_fields
    FROM parsed
),
widths AS (
    SELECT set_name, arg_max(n_fields, n * 1000000 + n_fields) AS width
    FROM (SELECT set_name, n_fields, count(*) AS n FROM checked WHERE ok GROUP BY set_name, n_fields)
    GROUP BY set_name
)
    SELECT 'desc' AS source, set_name, row_id, ok, n_fields FROM checked)
),
pca_part AS (
    SELECT * FROM (WITH lines AS (
    SELECT DISTINCT set_name, line_no, line FROM pca_lines
),
parsed AS (
    SELECT
        set_name,
        line_no AS row_id,
        line,
        regexp_replace(line, ',+$', '') AS body,
        regexp_replace(line, '[,\s]+$', '') = '' AS blank
    FROM lines
),
checked AS (
    SELECT
        *,
        NOT blank AND regexp_full_match(body, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*(,\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*)*') AS ok,
        len(string_split(body, ',')) AS n_fields
    FROM parsed
),
widths AS (
    SELECT set_name, arg_max(n_fields, n * 1000000 + n_fields) AS width
    FROM (SELECT set_name, n_fields, count(*) AS n FROM checked WHERE ok GROUP BY set_name, n_fields)
    GROUP BY set_name
)
    SELECT 'pca' AS source, set_name, row_id, ok, n_fields FROM checked)
),
lab_part AS (
    SELECT * FROM (WITH lines AS (
    SELECT DISTINCT set_name, line_no, line FROM labelled_lines
),
split AS (
    SELECT
        set_name,
        line_no AS row_id,
        line,
        CASE WHEN contains(line, ',') THEN split_part(line, ',', 1) END AS token,
        CASE WHEN contains(line, ',') THEN substr(line, instr(line, ',') + 1) END AS rest
    FROM lines
),
parsed AS (
    SELECT
        *,
        rest IS NULL OR regexp_replace(rest, '[,\s]+$', '') IN ('', 'null') AS no_features,
        regexp_replace(rest, ',+$', '') AS body
    FROM split
),
checked AS (
    SELECT
        *,
        NOT no_features AND regexp_full_match(body, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*(,\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*)*') AS ok,
        len(string_split(body, ',')) AS n_fields
    FROM parsed
),
widths AS (
    SELECT set_name, arg_max(n_fields, n * 1000000 + n_fields) AS width
    FROM (SELECT set_name, n_fields, count(*) AS n FROM checked WHERE ok GROUP BY set_name, n_fields)
    GROUP BY set_name
)
    SELECT 'labelled' AS source, set_name, row_id, ok, n_fields FROM checked)
),
all_parts AS (
    SELECT * FROM desc_part UNION ALL SELECT * FROM pca_part UNION ALL SELECT * FROM lab_part
),
counts AS (
    SELECT source, set_name, n_fields AS width, count(*) AS n_lines
    FROM all_parts WHERE ok GROUP BY source, set_name, n_fields
),
picked AS (
    SELECT source, set_name, arg_max(width, n_lines * 1000000 + width) AS set_width
    FROM counts GROUP BY source, set_name
)
SELECT c.source, c.set_name, CAST(c.width AS INTEGER) AS width, c.n_lines,
       c.width = p.set_width AS is_set_width
FROM counts AS c JOIN picked AS p USING (source, set_name)
