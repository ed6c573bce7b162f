WITH scored AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id) WHERE isfinite(challenger_score) AND challenger_score > 0
), ratios AS (
    SELECT claim_type, total_claim_cost / challenger_score AS ratio FROM scored WHERE isfinite(total_claim_cost)
), by_type AS (
    SELECT claim_type, list(ratio ORDER BY ratio) AS sorted FROM ratios GROUP BY claim_type HAVING count(*) >= 30
), margins AS (
    SELECT claim_type, sorted[(75 * len(sorted) + 99) // 100] AS m75, sorted[(90 * len(sorted) + 99) // 100] AS m90
    FROM by_type
), portfolio AS (
    SELECT sorted[(75 * len(sorted) + 99) // 100] AS all75, sorted[(90 * len(sorted) + 99) // 100] AS all90
    FROM (SELECT list(ratio ORDER BY ratio) AS sorted FROM ratios)
)
SELECT claim_id,
       if(m75 IS NULL, 'portfolio', 'type') AS basis,
       challenger_score * coalesce(m75, all75) AS reserve_75,
       challenger_score * coalesce(m90, all90) AS reserve_90
FROM scored LEFT JOIN margins ON scored.claim_type IS NOT DISTINCT FROM margins.claim_type, portfolio
WHERE total_claim_cost IS NULL
