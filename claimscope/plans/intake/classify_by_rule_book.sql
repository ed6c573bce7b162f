WITH dated AS (
    SELECT DISTINCT *,
           CASE WHEN days_before BETWEEN 0 AND 1799 THEN month(reported_on - days_before) END AS incident_month
    FROM incidents
)
SELECT i.claim_id, r.rule_id,
       coalesce(r.claim_type, 'Other Liability') AS claim_type,
       CASE WHEN reserve_position >= 0 AND reserve_position < 1
            THEN coalesce(reserve_base, 500) + coalesce(reserve_span, 5000) * reserve_position END AS initial_reserve
FROM dated i
LEFT JOIN claim_rules r
  ON (r.brands IS NULL OR list_contains(r.brands, i.brand))
 AND (r.regions IS NULL OR list_contains(r.regions, i.region))
 AND (r.incident_months IS NULL OR list_contains(r.incident_months, i.incident_month))
 AND (r.min_store_age IS NULL OR i.store_age_years >= r.min_store_age)
QUALIFY row_number() OVER (PARTITION BY i.claim_id ORDER BY r.priority, r.rule_id) = 1
