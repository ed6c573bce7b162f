WITH flagged AS (
    SELECT brand,
           CASE WHEN isfinite(total_claim_cost) THEN total_claim_cost END AS cost,
           (cost > 20000)::INT AS rule_flag,
           is_litigated AS recorded_flag
    FROM claims
)
SELECT brand, rule_flag, recorded_flag,
       count(*) AS claims,
       count(*) / sum(count(*)) OVER (PARTITION BY brand) AS brand_share,
       avg(cost) AS mean_cost
FROM flagged
GROUP BY brand, rule_flag, recorded_flag
