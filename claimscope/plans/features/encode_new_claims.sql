WITH layout AS (
    SELECT (SELECT coalesce(list(brand ORDER BY n DESC, brand), [])
            FROM (SELECT brand, count(*) AS n FROM claims WHERE brand IS NOT NULL GROUP BY ALL)) AS brands,
           (SELECT coalesce(list(region ORDER BY n DESC, region), [])
            FROM (SELECT region, count(*) AS n FROM claims WHERE region IS NOT NULL GROUP BY ALL)) AS regions,
           (SELECT coalesce(list(claim_type ORDER BY n DESC, claim_type), [])
            FROM (SELECT claim_type, count(*) AS n FROM claims WHERE claim_type IS NOT NULL GROUP BY ALL)) AS types
)
SELECT notice_id,
       coalesce(list_position(brands, brand) - 1, len(brands))::INT AS brand_idx,
       coalesce(list_position(regions, region) - 1, len(regions))::INT AS region_idx,
       coalesce(list_position(types, claim_type) - 1, len(types))::INT AS claim_type_idx,
       [if(value = brand, 1, 0) FOR value IN brands]::DOUBLE[] AS brand_vec,
       [if(value = region, 1, 0) FOR value IN regions]::DOUBLE[] AS region_vec,
       [if(value = claim_type, 1, 0) FOR value IN types]::DOUBLE[] AS claim_type_vec
FROM (SELECT DISTINCT notice_id, brand, region, claim_type FROM claim_notices), layout
