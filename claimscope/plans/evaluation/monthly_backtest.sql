WITH months AS (
    SELECT date_trunc('month', incident_date)::DATE AS incident_month,
           count(*) AS claims,
           sum(total_claim_cost) AS actual_total,
           sum(challenger_score) AS predicted_total,
           sqrt(avg((challenger_score - total_claim_cost) ** 2)) AS rmse
    FROM claims JOIN claim_scores USING (claim_id)
    WHERE incident_date IS NOT NULL AND isfinite(total_claim_cost) AND isfinite(challenger_score)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN sum(predicted_total) OVER twelve > 0
            THEN sum(actual_total) OVER twelve / sum(predicted_total) OVER twelve END AS trailing_ratio
FROM months
WINDOW twelve AS (ORDER BY 12 * year(incident_month) + month(incident_month) RANGE 11 PRECEDING)
