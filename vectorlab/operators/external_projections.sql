-- External projection lines that parse with exactly 8 numbers.
WITH lines AS (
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
SELECT
    set_name,
    row_id,
    list_transform(string_split(body, ','), lambda f: CASE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '(?i)[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '(?i)\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '(?i)-inf(inity)?') THEN '-inf'::DOUBLE ELSE CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS features
FROM checked
WHERE ok AND n_fields = 8
