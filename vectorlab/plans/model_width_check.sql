-- Each stored model version: is it the latest, and does its weight count fit its set.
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
set_widths AS (
    SELECT DISTINCT c.set_name, CAST(w.width AS INTEGER) AS set_width
    FROM checked AS c JOIN widths AS w USING (set_name)
    WHERE c.ok AND c.n_fields = w.width
),
ranked AS (
    SELECT model_id, model_path, set_name, len(weights) AS n_weights,
        row_number() OVER (PARTITION BY model_path ORDER BY saved_at DESC, model_id DESC) = 1 AS is_latest
    FROM stored_models
)
SELECT
    r.model_id,
    r.model_path,
    r.is_latest,
    CAST(r.n_weights AS INTEGER) AS n_weights,
    s.set_width,
    CASE WHEN s.set_width IS NOT NULL THEN r.n_weights = s.set_width END AS width_ok,
    r.is_latest AND coalesce(r.n_weights = s.set_width, false) AS usable
FROM ranked AS r LEFT JOIN set_widths AS s USING (set_name)
