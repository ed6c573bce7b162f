WITH latest AS (
    SELECT * FROM claim_notices
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC, notice_id DESC) = 1
), applied AS (
    SELECT claim_id, notice_id, initial_reserve, coefficient,
           CASE feature WHEN 'intercept' THEN 1
                        WHEN 'brand' THEN if(brand = category, 1, 0)
                        WHEN 'region' THEN if(region = category, 1, 0)
                        WHEN 'claim_type' THEN if(claim_type = category, 1, 0)
                        WHEN 'store_age_years' THEN store_age_years
                        WHEN 'is_weekend' THEN if(isodow(incident_date) >= 6, 1, 0)
                        WHEN 'is_winter' THEN if(month(incident_date) IN (12, 1, 2, 3), 1, 0) END AS value
    FROM latest LEFT JOIN rating_terms ON isfinite(coefficient)
    WHERE store_age_years IS NOT NULL AND isfinite(initial_reserve)
)
SELECT claim_id, notice_id, initial_reserve, exp(coalesce(sum(coefficient * value), 0)) AS rated_cost
FROM applied
GROUP BY claim_id, notice_id, initial_reserve
HAVING initial_reserve < rated_cost
