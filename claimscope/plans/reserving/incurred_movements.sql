WITH states AS (
    SELECT claim_id, NULL AS changed_at, NULL AS revision_id, false AS is_deleted, initial_reserve, total_claim_cost
    FROM claims
    UNION
    SELECT claim_id, changed_at, revision_id, is_deleted, initial_reserve, total_claim_cost
    FROM claim_revisions
), valued AS (
    SELECT *, total_claim_cost IS NULL AS is_open,
           CASE WHEN is_deleted THEN 0 WHEN isfinite(total_claim_cost) THEN total_claim_cost
                WHEN isfinite(initial_reserve) THEN initial_reserve ELSE 0 END AS incurred
    FROM states
), steps AS (
    SELECT changed_at, incurred - lag(incurred, 1, 0) OVER history AS change,
           CASE WHEN is_deleted THEN 'withdrawn'
                WHEN lag(is_deleted, 1, true) OVER history THEN 'added'
                WHEN lag(is_open) OVER history = is_open THEN 'revalued'
                WHEN is_open THEN 'reopened' ELSE 'settled' END AS movement
    FROM valued
    WINDOW history AS (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST, revision_id)
)
SELECT date_trunc('month', changed_at)::DATE AS month, movement, count(*) AS revisions,
       sum(greatest(change, 0)) AS increase, sum(greatest(-change, 0)) AS decrease
FROM steps
WHERE changed_at IS NOT NULL
GROUP BY ALL
