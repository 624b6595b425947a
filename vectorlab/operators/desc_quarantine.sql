-- Descriptor positions that are not good rows, with the reason.
WITH lines AS (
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
SELECT
    c.set_name,
    c.row_id,
    c.line,
    CASE WHEN c.blank THEN 'empty' WHEN NOT c.ok THEN 'bad_number' ELSE 'width' END AS reason
FROM checked AS c
LEFT JOIN widths AS w USING (set_name)
WHERE c.blank OR NOT c.ok OR c.n_fields <> w.width
