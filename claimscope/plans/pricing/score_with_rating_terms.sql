WITH applied AS (
    SELECT claim_id, store_age_years, feature, coefficient,
           CASE feature WHEN 'intercept' THEN 1
                        WHEN 'brand' THEN if(brand = category, 1, 0)
                        WHEN 'region' THEN if(region = category, 1, 0)
                        WHEN 'claim_type' THEN if(claim_type = category, 1, 0)
                        WHEN 'store_age_years' THEN store_age_years
                        WHEN 'is_weekend' THEN if(isodow(incident_date) >= 6, 1, 0)
                        WHEN 'is_winter' THEN if(month(incident_date) IN (12, 1, 2, 3), 1, 0) END AS value
    FROM claims LEFT JOIN rating_terms ON isfinite(coefficient)
)
SELECT claim_id,
       CASE WHEN store_age_years IS NOT NULL THEN exp(coalesce(sum(coefficient * value), 0)) END AS rated_cost,
       (3 - count(DISTINCT feature) FILTER (value = 1 AND feature IN ('brand', 'region', 'claim_type')))::INT
           AS unrated_columns
FROM applied
GROUP BY claim_id, store_age_years
