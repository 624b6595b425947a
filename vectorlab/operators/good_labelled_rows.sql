-- Good labelled rows: token before the first comma, label 1.0 only for 'm',
-- and a number list of the set's usual width after it.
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
    c.token,
    CASE WHEN c.token = 'm' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
    list_transform(string_split(body, ','), lambda f: CASE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '(?i)[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '(?i)\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(regexp_replace(f, '^\s+|\s+$', '', 'g'), '(?i)-inf(inity)?') THEN '-inf'::DOUBLE ELSE CAST(regexp_replace(f, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS features
FROM checked AS c
JOIN widths AS w USING (set_name)
WHERE c.ok AND c.n_fields = w.width
