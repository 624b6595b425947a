-- Class counts of good labelled rows per set.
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
),
good AS (
    SELECT c.set_name, c.token FROM checked AS c JOIN widths AS w USING (set_name)
    WHERE c.ok AND c.n_fields = w.width
)
SELECT
    set_name,
    count(*) AS n_rows,
    count(*) FILTER (WHERE token = 'm') AS n_pos,
    count(*) FILTER (WHERE token IS DISTINCT FROM 'm') AS n_neg,
    (count(*) FILTER (WHERE token = 'm'))::DOUBLE / count(*) AS pos_rate,
    count(*) FILTER (WHERE token IS NULL OR token NOT IN ('m', 'f')) AS n_odd_tokens
FROM good
GROUP BY set_name
