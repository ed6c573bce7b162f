WITH used AS (
    SELECT store_id, stores.region, fryer_model, total_claim_cost, is_litigated,
           CASE WHEN store_age_years >= 0 THEN store_age_years // 5 * 5 END AS age_band
    FROM claims JOIN stores USING (store_id)
    WHERE contains(claim_type, 'Fryer') AND isfinite(total_claim_cost) AND total_claim_cost > 0
)
SELECT region, fryer_model, age_band,
       count(*) AS claims,
       count(DISTINCT store_id) AS claiming_stores,
       avg(total_claim_cost) AS mean_cost,
       avg(total_claim_cost) / (SELECT avg(total_claim_cost) FROM used) AS relativity,
       avg(is_litigated) FILTER (is_litigated IN (0, 1)) AS litigated_share
FROM used
GROUP BY region, fryer_model, age_band
