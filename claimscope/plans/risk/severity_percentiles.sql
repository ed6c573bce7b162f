WITH ranked AS (
    SELECT claim_type, total_claim_cost AS cost,
           row_number() OVER (PARTITION BY claim_type ORDER BY total_claim_cost) AS place,
           count(*) OVER (PARTITION BY claim_type) AS n
    FROM claims
    WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
), marked AS (
    SELECT *, max(cost) FILTER (place = (99 * n + 99) // 100) OVER (PARTITION BY claim_type) AS threshold FROM ranked
)
SELECT claim_type,
       count(*) AS claims,
       max(cost) FILTER (place = (50 * n + 99) // 100) AS p50,
       max(cost) FILTER (place = (90 * n + 99) // 100) AS p90,
       any_value(threshold) AS p99,
       max(cost) AS max_cost,
       count(*) FILTER (cost > threshold) AS shock_claims,
       sum(if(cost > threshold, cost, 0)) / sum(cost) AS shock_cost_share
FROM marked
GROUP BY claim_type
