WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), predictions AS (
    SELECT *, 'incumbent' AS model, incumbent_score AS prediction FROM judged
    UNION ALL
    SELECT *, 'challenger', challenger_score FROM judged
), ranked AS (
    SELECT *, (ntile(10) OVER (PARTITION BY model ORDER BY prediction, claim_id))::INT AS decile FROM predictions
)
SELECT model, decile,
       count(*) AS claims,
       min(prediction) AS min_prediction,
       max(prediction) AS max_prediction,
       avg(prediction) AS avg_predicted_cost,
       avg(total_claim_cost) AS avg_actual_cost
FROM ranked
GROUP BY model, decile
