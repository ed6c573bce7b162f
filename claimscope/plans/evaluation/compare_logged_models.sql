WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), predictions AS (
    SELECT *, 'incumbent' AS model, incumbent_score AS prediction FROM judged
    UNION ALL
    SELECT *, 'challenger', challenger_score FROM judged
), errors AS (
    SELECT model, count(*) AS claims,
           sqrt(avg((prediction - total_claim_cost) ** 2)) AS rmse,
           avg(abs(prediction - total_claim_cost)) AS mae
    FROM predictions
    GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY rmse, model <> 'incumbent') = 1 AS is_winner FROM errors
