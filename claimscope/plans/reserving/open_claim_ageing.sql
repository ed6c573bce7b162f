SELECT brand,
       CASE WHEN age IS NULL THEN 'unknown'
            WHEN age < 0 THEN 'future'
            WHEN age <= 89 THEN '0-89'
            WHEN age <= 364 THEN '90-364'
            WHEN age <= 1799 THEN '365-1799'
            ELSE '1800+' END AS age_band,
       count(*) AS open_claims,
       sum(if(isfinite(initial_reserve), initial_reserve, 0)) AS total_reserve,
       min(incident_date) AS oldest_incident
FROM (SELECT *, DATE '2025-12-31' - incident_date AS age FROM claims WHERE total_claim_cost IS NULL)
GROUP BY ALL
