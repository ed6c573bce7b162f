WITH paid AS (
    SELECT brand, total_claim_cost AS cost, unnest([0, 10000, 25000, 50000, 100000])::DOUBLE AS layer_from,
           unnest([10000, 25000, 50000, 100000, NULL])::DOUBLE AS layer_to
    FROM claims
    WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
)
SELECT brand, layer_from, layer_to, count(*) FILTER (cost > layer_from) AS claims,
       sum(CASE WHEN cost <= layer_from THEN 0 WHEN cost > layer_to THEN layer_to - layer_from
                ELSE cost - layer_from END) AS layer_cost,
       layer_cost / sum(cost) AS cost_share
FROM paid
GROUP BY brand, layer_from, layer_to
