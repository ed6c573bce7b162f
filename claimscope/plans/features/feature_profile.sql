WITH usable AS (
    SELECT * FROM claims WHERE isfinite(total_claim_cost) AND total_claim_cost > 0 AND store_age_years IS NOT NULL
), slots AS (
    SELECT DISTINCT feature, category
    FROM (UNPIVOT usable ON brand, region, claim_type INTO NAME feature VALUE category)
    UNION ALL
    SELECT unnest(['store_age_years', 'is_weekend', 'is_winter']), NULL
), entries AS (
    SELECT feature, category, total_claim_cost,
           CASE feature WHEN 'brand' THEN if(brand = category, 1, 0)
                        WHEN 'region' THEN if(region = category, 1, 0)
                        WHEN 'claim_type' THEN if(claim_type = category, 1, 0)
                        WHEN 'store_age_years' THEN store_age_years
                        WHEN 'is_weekend' THEN if(isodow(incident_date) >= 6, 1, 0)
                        ELSE if(month(incident_date) IN (12, 1, 2, 3), 1, 0) END::DOUBLE AS value
    FROM usable, slots
)
SELECT feature, category,
       count(*) FILTER (value <> 0) AS nonzero_claims,
       avg(value) AS slot_mean,
       stddev_pop(value) AS slot_stddev,
       CASE WHEN min(value) < max(value) AND min(total_claim_cost) < max(total_claim_cost)
            THEN corr(value, total_claim_cost) END AS cost_correlation
FROM entries
GROUP BY feature, category
