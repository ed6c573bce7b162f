WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), scoped AS (
    SELECT 'all' AS scope, * REPLACE (NULL::TEXT AS brand) FROM judged
    UNION ALL
    SELECT 'brand', * FROM judged
), ranked AS (
    SELECT *, ntile(10) OVER (PARTITION BY scope, brand ORDER BY challenger_score, claim_id) AS decile FROM scoped
)
SELECT scope, brand,
       count(*) AS claims,
       avg(total_claim_cost) FILTER (decile = 1) AS bottom_mean_cost,
       avg(total_claim_cost) FILTER (decile = 10) AS top_mean_cost,
       CASE WHEN bottom_mean_cost > 0 THEN top_mean_cost / bottom_mean_cost END AS lift
FROM ranked
GROUP BY scope, brand
HAVING count(*) >= 10
