WITH banded AS (
    SELECT claim_type,
           CASE WHEN isfinite(initial_reserve) THEN initial_reserve END AS reserve,
           CASE WHEN contains(claim_type, 'Fryer') THEN 'fryer'
                WHEN contains(claim_type, 'Ice') THEN 'ice'
                ELSE 'standard' END AS tier,
           CASE tier WHEN 'fryer' THEN 5000 WHEN 'ice' THEN 2000 ELSE 500 END AS low,
           CASE tier WHEN 'fryer' THEN 50000 WHEN 'ice' THEN 22000 ELSE 5500 END AS high
    FROM claims
)
SELECT claim_type, tier,
       count(*) AS claims,
       count(*) FILTER (reserve IS NULL) AS no_reserve,
       count(*) FILTER (reserve < low) AS below_band,
       count(*) FILTER (reserve >= low AND reserve < high) AS in_band,
       count(*) FILTER (reserve >= high) AS above_band,
       avg((reserve - low) / (high - low)) FILTER (reserve >= low AND reserve < high) AS mean_position
FROM banded
GROUP BY claim_type, tier
