-- Per set: descriptor positions, metadata data lines, their sum, paired positions.
WITH descs AS (
    SELECT set_name, count(DISTINCT line_no) AS n_feature_lines,
           list(DISTINCT line_no) AS positions
    FROM desc_lines GROUP BY set_name
),
metas AS (
    SELECT set_name, count(*) AS n_metadata_lines
    FROM (SELECT DISTINCT set_name, line_no, line FROM meta_lines)
    WHERE NOT starts_with(line, '#Idx,')
    GROUP BY set_name
),
joined AS (
    SELECT
        coalesce(d.set_name, m.set_name) AS set_name,
        coalesce(d.n_feature_lines, 0) AS n_feature_lines,
        coalesce(m.n_metadata_lines, 0) AS n_metadata_lines,
        d.positions
    FROM descs AS d FULL OUTER JOIN metas AS m USING (set_name)
)
SELECT
    set_name,
    n_feature_lines,
    n_metadata_lines,
    n_feature_lines + n_metadata_lines AS n_total,
    CAST(len(list_distinct(list_concat(
        coalesce(positions, []),
        CAST(range(0, n_metadata_lines) AS BIGINT[])
    ))) AS BIGINT) AS n_positions,
    n_feature_lines = n_metadata_lines AS aligned
FROM joined
