SELECT date_trunc('week', changed_at)::DATE AS week_start,
       count(*) AS valuations,
       sqrt(avg((incumbent_score - total_claim_cost) ** 2)) AS incumbent_rmse,
       avg(abs(incumbent_score - total_claim_cost)) AS incumbent_mae,
       sqrt(avg((challenger_score - total_claim_cost) ** 2)) AS challenger_rmse,
       avg(abs(challenger_score - total_claim_cost)) AS challenger_mae,
       if(challenger_rmse < incumbent_rmse, 'challenger', 'incumbent') AS leader
FROM (SELECT DISTINCT * FROM claim_revisions) JOIN claim_scores USING (claim_id)
WHERE NOT is_deleted AND isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
GROUP BY week_start
