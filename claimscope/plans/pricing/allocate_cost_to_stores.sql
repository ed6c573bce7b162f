WITH paid AS (
    SELECT * FROM claims WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
), sites AS (
    SELECT store_id, stores.brand, stores.region, coalesce(sum(total_claim_cost), 0) AS own_cost
    FROM stores LEFT JOIN paid USING (store_id)
    WHERE stores.brand IS NOT NULL AND stores.region IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, own_cost,
       (SELECT coalesce(sum(total_claim_cost), 0) FROM paid) / count(*) OVER () AS flat_charge,
       avg(own_cost) OVER (PARTITION BY brand, region)
           + (SELECT coalesce(sum(total_claim_cost), 0) FROM paid ANTI JOIN sites USING (store_id))
             / count(*) OVER () AS segment_charge
FROM sites
