WITH latest AS (
    SELECT * FROM claim_revisions
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT * FROM claims ANTI JOIN latest USING (claim_id)
    UNION ALL BY NAME
    SELECT * FROM latest WHERE NOT is_deleted
)
SELECT brand,
       count(*) AS claims,
       count(*) FILTER (total_claim_cost IS NULL) AS open_claims,
       sum(if(isfinite(total_claim_cost), total_claim_cost, 0)) AS settled_cost,
       sum(if(total_claim_cost IS NULL AND isfinite(initial_reserve), initial_reserve, 0)) AS open_reserve
FROM revised
GROUP BY brand
