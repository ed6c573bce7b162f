WITH misses AS (
    SELECT claim_id, brand, total_claim_cost, challenger_score, total_claim_cost - challenger_score AS miss
    FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(challenger_score)
)
SELECT claim_id, brand,
       (row_number() OVER (PARTITION BY brand ORDER BY miss DESC, claim_id))::INT AS miss_rank,
       total_claim_cost, challenger_score, miss,
       miss * miss / sum(miss * miss) OVER (PARTITION BY brand) AS error_share
FROM misses
QUALIFY miss > 0 AND miss_rank <= 20
