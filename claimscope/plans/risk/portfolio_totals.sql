SELECT coalesce(nullif(concat_ws(',', if(grouping(brand) = 0, 'brand', NULL),
                                      if(grouping(region) = 0, 'region', NULL),
                                      if(grouping(claim_type) = 0, 'claim_type', NULL)), ''), 'all') AS grouped_by,
       brand, region, claim_type,
       count(*) AS claims,
       count(*) FILTER (total_claim_cost IS NULL) AS open_claims,
       count(*) FILTER (is_litigated = 1) AS litigated_claims,
       sum(if(isfinite(initial_reserve), initial_reserve, 0)) AS total_reserve,
       sum(if(isfinite(total_claim_cost), total_claim_cost, 0)) AS total_cost
FROM claims
GROUP BY CUBE (brand, region, claim_type)
HAVING count(*) > 0
