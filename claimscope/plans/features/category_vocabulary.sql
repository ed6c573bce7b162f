SELECT feature, category,
       count(*) AS claims,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
       (count(*) OVER (PARTITION BY feature))::INT AS unknown_index
FROM (UNPIVOT claims ON brand, region, claim_type INTO NAME feature VALUE category)
GROUP BY feature, category
