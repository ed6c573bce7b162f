WITH checked AS (
    SELECT claim_id,
           NOT coalesce(isfinite(total_claim_cost), false) AS cost_missing,
           coalesce(isfinite(total_claim_cost) AND total_claim_cost <= 0, false) AS cost_not_positive,
           store_age_years IS NULL AS age_missing,
           coalesce(store_age_years < 0, false) AS age_negative,
           incident_date IS NULL AS date_missing,
           coalesce(DATE '2025-12-31' - incident_date NOT BETWEEN 0 AND 1799, false) AS date_out_of_range,
           '' IN (coalesce(brand, ''), coalesce(region, ''), coalesce(claim_type, '')) AS category_missing,
           claims.store_id IS NOT NULL AND listed.store_id IS NULL AS unknown_store,
           cost_missing OR cost_not_positive OR age_missing OR age_negative OR date_missing
               OR date_out_of_range OR category_missing OR unknown_store AS "any"
    FROM claims LEFT JOIN (SELECT store_id FROM stores) AS listed ON claims.store_id = listed.store_id
), failures AS (
    SELECT * FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (claim_id)) INTO NAME check_name VALUE failed) WHERE failed
), checks AS (
    SELECT unnest(['cost_missing', 'cost_not_positive', 'age_missing', 'age_negative', 'date_missing',
                   'date_out_of_range', 'category_missing', 'unknown_store', 'any']) AS check_name
)
SELECT check_name,
       count(claim_id) AS failed_claims,
       (SELECT count(*) FROM claims) AS checked_claims,
       min(claim_id) AS first_claim_id,
       check_name IN ('cost_missing', 'cost_not_positive', 'age_missing') AS blocks_training
FROM checks LEFT JOIN failures USING (check_name)
GROUP BY check_name
