WITH kept AS (
    SELECT * FROM claims WHERE store_age_years IS NOT NULL
), layout AS (
    SELECT (SELECT coalesce(list(brand ORDER BY n DESC, brand), [])
            FROM (SELECT brand, count(*) AS n FROM kept WHERE brand IS NOT NULL GROUP BY ALL)) AS brands,
           (SELECT coalesce(list(region ORDER BY n DESC, region), [])
            FROM (SELECT region, count(*) AS n FROM kept WHERE region IS NOT NULL GROUP BY ALL)) AS regions,
           (SELECT coalesce(list(claim_type ORDER BY n DESC, claim_type), [])
            FROM (SELECT claim_type, count(*) AS n FROM kept WHERE claim_type IS NOT NULL GROUP BY ALL)) AS types
)
SELECT claim_id, total_claim_cost, is_litigated,
       list_concat([if(value = brand, 1, 0) FOR value IN brands],
                   [if(value = region, 1, 0) FOR value IN regions],
                   [if(value = claim_type, 1, 0) FOR value IN types],
                   [store_age_years,
                    if(isodow(incident_date) >= 6, 1, 0),
                    if(month(incident_date) IN (12, 1, 2, 3), 1, 0)])::DOUBLE[] AS features
FROM kept, layout
