WITH reserved AS (
    SELECT * FROM claims WHERE isfinite(initial_reserve) AND initial_reserve > 0
), settled AS (
    SELECT * FROM reserved WHERE isfinite(total_claim_cost)
), factors AS (
    SELECT claim_type, sum(total_claim_cost) / sum(initial_reserve) AS factor FROM settled GROUP BY claim_type
), developed AS (
    SELECT claim_id, initial_reserve,
           if(factor IS NULL, 'portfolio', 'type') AS basis,
           coalesce(factor, (SELECT sum(total_claim_cost) / sum(initial_reserve) FROM settled)) AS development_factor
    FROM reserved LEFT JOIN factors ON reserved.claim_type IS NOT DISTINCT FROM factors.claim_type
    WHERE total_claim_cost IS NULL
)
SELECT claim_id, basis, development_factor, initial_reserve * development_factor AS projected_cost FROM developed
