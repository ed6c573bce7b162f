SELECT brand, region,
       count(*) AS claims,
       sum(initial_reserve) AS total_reserve,
       sum(challenger_score) AS total_predicted,
       sum(greatest(initial_reserve - challenger_score, 0)) AS excess,
       sum(greatest(challenger_score - initial_reserve, 0)) AS shortfall,
       count(*) FILTER (challenger_score > initial_reserve) AS under_reserved
FROM claims JOIN claim_scores USING (claim_id)
WHERE isfinite(initial_reserve) AND isfinite(challenger_score)
GROUP BY brand, region
