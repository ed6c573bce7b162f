WITH judged AS (
    SELECT * FROM claims JOIN claim_scores USING (claim_id)
    WHERE isfinite(total_claim_cost) AND isfinite(incumbent_score) AND isfinite(challenger_score)
), predictions AS (
    SELECT *, 'incumbent' AS model, incumbent_score AS prediction FROM judged
    UNION ALL
    SELECT *, 'challenger', challenger_score FROM judged
), options AS (
    FROM (VALUES ('incumbent'), ('challenger')) AS models(model), (VALUES (5000), (10000), (20000), (40000)) AS cuts(cutoff)
)
SELECT model, cutoff,
       count(*) FILTER (prediction >= cutoff) AS flagged,
       flagged / nullif(count(claim_id), 0) AS flagged_share,
       sum(if(prediction >= cutoff, total_claim_cost, 0)) / nullif(sum(total_claim_cost), 0) AS cost_share,
       count(*) FILTER (prediction >= cutoff AND is_litigated = 1) / nullif(flagged, 0) AS litigation_precision,
       count(*) FILTER (prediction >= cutoff AND is_litigated = 1)
           / nullif(count(*) FILTER (is_litigated = 1), 0) AS litigation_recall
FROM options LEFT JOIN predictions USING (model)
GROUP BY model, cutoff
