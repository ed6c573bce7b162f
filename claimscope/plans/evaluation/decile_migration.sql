WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), ranked AS (
    SELECT total_claim_cost,
           (ntile(10) OVER (ORDER BY incumbent_score, claim_id))::INT AS incumbent_decile,
           (ntile(10) OVER (ORDER BY challenger_score, claim_id))::INT AS challenger_decile
    FROM judged
)
SELECT incumbent_decile, challenger_decile,
       count(*) AS claims,
       count(*) / sum(count(*)) OVER (PARTITION BY incumbent_decile) AS share,
       avg(total_claim_cost) AS avg_actual_cost
FROM ranked
GROUP BY incumbent_decile, challenger_decile
