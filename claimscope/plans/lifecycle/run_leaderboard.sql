SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY metrics.rmse, started_at, run_id))::INT AS place,
       run_id, params.model_type, params.max_iter, params.max_depth, metrics.rmse, metrics.mae,
       count(*) OVER (PARTITION BY model_name) AS eligible_runs
FROM model_runs
WHERE status = 'FINISHED' AND model_name IS NOT NULL AND isfinite(metrics.rmse)
QUALIFY place <= 3
