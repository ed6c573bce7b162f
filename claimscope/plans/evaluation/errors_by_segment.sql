WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), predictions AS (
    SELECT *, 'incumbent' AS model, incumbent_score AS prediction FROM judged
    UNION ALL
    SELECT *, 'challenger', challenger_score FROM judged
)
SELECT model,
       CASE grouping(brand, region) WHEN 0 THEN 'segment' WHEN 1 THEN 'brand' ELSE 'all' END AS level,
       brand, region,
       count(*) AS claims,
       sqrt(avg((prediction - total_claim_cost) ** 2)) AS rmse,
       avg(abs(prediction - total_claim_cost)) AS mae,
       sum(total_claim_cost) AS actual_total,
       sum(prediction) AS predicted_total
FROM predictions
GROUP BY model, ROLLUP (brand, region)
