WITH paid AS (
    SELECT *,
           avg(total_claim_cost) OVER () AS portfolio_mean,
           avg(total_claim_cost) OVER (PARTITION BY claim_type) AS expected
    FROM claims
    WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
)
SELECT brand, region,
       count(*) AS claims,
       avg(total_claim_cost) AS mean_cost,
       mean_cost / any_value(portfolio_mean) AS relativity,
       sum(total_claim_cost) / sum(expected) AS mix_adjusted_relativity
FROM paid
GROUP BY brand, region
