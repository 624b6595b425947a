-- Labelled positions that are not good rows, with the reason.
WITH lines AS (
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
SELECT
    c.set_name,
    c.row_id,
    c.line,
    CASE
        WHEN c.no_features THEN 'no_features'
        WHEN NOT c.ok THEN 'bad_number'
        ELSE 'width'
    END AS reason
FROM checked AS c
LEFT JOIN widths AS w USING (set_name)
WHERE c.no_features OR NOT c.ok OR c.n_fields <> w.width
