WITH scores AS (
    SELECT claim_id, challenger_score AS score FROM claim_scores WHERE isfinite(challenger_score)
), holdout AS (
    SELECT score, ntile(10) OVER (ORDER BY score) AS decile
    FROM claims JOIN scores USING (claim_id)
    WHERE isfinite(total_claim_cost)
), threshold AS (
    SELECT min(score) AS cutoff FROM holdout WHERE decile = 10
)
SELECT claim_id, score, cutoff, score >= cutoff AS is_high_exposure
FROM (SELECT DISTINCT claim_id FROM claim_notices) LEFT JOIN scores USING (claim_id), threshold
