SELECT claim_id,
       count(*) OVER year_before AS prior_claims,
       coalesce(sum(if(isfinite(total_claim_cost) AND total_claim_cost > 0, total_claim_cost, 0)) OVER year_before, 0)
           AS prior_cost,
       (day_number - max(day_number) OVER ever_before)::INT AS days_since_last
FROM (SELECT *, incident_date - DATE '1970-01-01' AS day_number FROM claims)
WHERE store_id IS NOT NULL AND incident_date IS NOT NULL
WINDOW year_before AS (PARTITION BY store_id ORDER BY day_number RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING),
       ever_before AS (PARTITION BY store_id ORDER BY day_number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
