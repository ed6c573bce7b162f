WITH paid AS (
    SELECT store_id, total_claim_cost, avg(total_claim_cost) OVER (PARTITION BY claim_type) AS expected
    FROM claims
    WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
), experience AS (
    SELECT store_id,
           count(total_claim_cost) AS claims,
           coalesce(sum(total_claim_cost), 0) AS actual_cost,
           coalesce(sum(expected), 0) AS expected_cost
    FROM stores LEFT JOIN paid USING (store_id)
    GROUP BY store_id
)
SELECT *,
       claims / (claims + 50) AS credibility,
       if(claims = 0, 1, 1 + credibility * (actual_cost / expected_cost - 1)) AS modifier
FROM experience
