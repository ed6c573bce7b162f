WITH calendar AS (
    SELECT DATE '2025-12-31' - range::INT AS incident_date,
           if(month(incident_date) IN (12, 1, 2, 3), 1, 0) AS is_winter,
           if(isodow(incident_date) >= 6, 1, 0) AS is_weekend
    FROM range(1800)
), seasons AS (
    SELECT *, count(*) OVER (PARTITION BY is_winter, is_weekend) AS season_days FROM calendar
)
SELECT region, is_winter, is_weekend,
       count(*) AS claims,
       count(*) / any_value(season_days) AS claims_per_day,
       avg(total_claim_cost) FILTER (isfinite(total_claim_cost) AND total_claim_cost > 0) AS mean_cost,
       avg(if(contains(claim_type, 'Ice'), 1, 0)) AS ice_share
FROM claims JOIN seasons USING (incident_date)
GROUP BY region, is_winter, is_weekend
