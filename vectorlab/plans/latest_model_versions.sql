-- Latest stored row per model path (greatest saved_at, tie: greater model_id).
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY model_path ORDER BY saved_at DESC, model_id DESC) AS rn,
        count(*) OVER (PARTITION BY model_path) AS n_versions
    FROM stored_models
)
SELECT model_id, model_path, kind, set_name, weights, intercept, threshold, saved_at, n_versions
FROM ranked WHERE rn = 1
