WITH paid AS (
    SELECT * FROM claims WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
), totals AS (
    SELECT CASE WHEN store_age_years >= 0 THEN store_age_years // 5 * 5 END AS age_band, claim_type, region,
           count(*) AS claims, avg(total_claim_cost) AS mean_cost, sum(total_claim_cost) AS total_cost
    FROM paid
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT (row_number() OVER (ORDER BY mean_cost DESC, age_band NULLS FIRST, claim_type NULLS FIRST,
                                    region NULLS FIRST))::INT AS hotspot_rank,
       *,
       mean_cost / (SELECT avg(total_claim_cost) FROM paid) AS relativity
FROM totals
QUALIFY hotspot_rank <= 20
