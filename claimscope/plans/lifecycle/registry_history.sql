WITH versions AS (
    SELECT run_id, model_name,
           (row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id))::INT AS model_version,
           CASE WHEN isfinite(metrics.rmse) THEN metrics.rmse END AS rmse
    FROM model_runs
    WHERE status = 'FINISHED' AND model_name IS NOT NULL
), judged AS (
    SELECT *, coalesce(rmse < coalesce(min(rmse) OVER earlier, 'infinity'), false) AS is_promoted
    FROM versions
    WINDOW earlier AS (PARTITION BY model_name ORDER BY model_version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_id, model_name, model_version, is_promoted,
       last_value(CASE WHEN is_promoted THEN run_id END IGNORE NULLS) OVER so_far AS champion_run_id,
       min(rmse) OVER so_far AS champion_rmse
FROM judged
WINDOW so_far AS (PARTITION BY model_name ORDER BY model_version)
