WITH accepted AS (
    SELECT DISTINCT *, reported_on - days_before AS incident_date
    FROM incidents
    WHERE reported_on IS NOT NULL
      AND days_before BETWEEN 0 AND 1799
      AND reserve_position >= 0 AND reserve_position < 1
      AND isfinite(development_factor) AND development_factor > 0
), typed AS (
    SELECT *,
           CASE WHEN brand = 'Brewmarrow' THEN 'Hot Drink Scald'
                WHEN brand IN ('Grillvane', 'Cluckwhistle') THEN 'Fryer Oil Burn'
                WHEN region IN ('Norvath', 'Eskerholt') AND month(incident_date) IN (12, 1, 2, 3) THEN 'Fall on Ice'
                ELSE 'Other Liability' END AS claim_type
    FROM accepted
)
SELECT claim_id, store_id, brand, region, store_age_years, incident_date, claim_type,
       CASE WHEN contains(claim_type, 'Fryer') THEN 5000 + 45000 * reserve_position
            WHEN contains(claim_type, 'Ice') THEN 2000 + 20000 * reserve_position
            ELSE 500 + 5000 * reserve_position END AS initial_reserve,
       initial_reserve * development_factor AS total_claim_cost,
       (total_claim_cost > 20000)::INT AS is_litigated
FROM typed
