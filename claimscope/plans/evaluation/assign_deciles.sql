SELECT claim_id, challenger_score AS score,
       row_number() OVER by_risk AS risk_rank,
       (ntile(10) OVER by_risk)::INT AS decile
FROM claim_scores
WHERE isfinite(challenger_score)
WINDOW by_risk AS (ORDER BY challenger_score, claim_id)
