WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), ranked AS (
    SELECT *, (ntile(10) OVER (ORDER BY challenger_score / incumbent_score, claim_id))::INT AS decile
    FROM judged
    WHERE incumbent_score > 0 AND challenger_score > 0
)
SELECT decile,
       count(*) AS claims,
       avg(incumbent_score) AS avg_incumbent,
       avg(challenger_score) AS avg_challenger,
       avg(total_claim_cost) AS avg_actual_cost,
       if(abs(avg_challenger - avg_actual_cost) < abs(avg_incumbent - avg_actual_cost),
          'challenger', 'incumbent') AS closer_model
FROM ranked
GROUP BY decile
