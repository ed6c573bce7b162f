WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), predictions AS (
    SELECT *, 'incumbent' AS model, incumbent_score AS prediction FROM judged
    UNION ALL
    SELECT *, 'challenger', challenger_score FROM judged
), ranked AS (
    SELECT model, total_claim_cost AS cost,
           rank() OVER (PARTITION BY model ORDER BY prediction)
               + (count(*) OVER (PARTITION BY model, prediction) - 1) / 2 AS by_score,
           rank() OVER (PARTITION BY model ORDER BY total_claim_cost)
               + (count(*) OVER (PARTITION BY model, total_claim_cost) - 1) / 2 AS by_cost
    FROM predictions
    WHERE total_claim_cost > 0
)
SELECT model,
       count(*) AS claims,
       2 * sum(by_score * cost) / (count(*) * sum(cost)) - (count(*) + 1) / count(*) AS gini,
       CASE WHEN min(cost) < max(cost)
            THEN gini / (2 * sum(by_cost * cost) / (count(*) * sum(cost)) - (count(*) + 1) / count(*))
       END AS normalized_gini
FROM ranked
GROUP BY model
