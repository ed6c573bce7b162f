WITH paid AS (
    SELECT claim_type, total_claim_cost, ln(total_claim_cost) AS y, (incident_date - DATE '2025-12-31') / 365.25 AS x
    FROM claims
    WHERE isfinite(total_claim_cost) AND total_claim_cost > 0
      AND incident_date BETWEEN DATE '2025-12-31' - 1799 AND DATE '2025-12-31'
), fits AS (
    SELECT claim_type, count(*) AS claims, avg(total_claim_cost) AS mean_cost,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           1.96 * sqrt(regr_syy(y, x) * (1 - regr_r2(y, x)) / (count(*) - 2) / regr_sxx(y, x)) AS margin
    FROM paid
    GROUP BY claim_type
    HAVING count(*) >= 100
)
SELECT claim_type, claims, mean_cost, exp(slope) - 1 AS annual_trend,
       exp(slope - margin) - 1 AS trend_low, exp(slope + margin) - 1 AS trend_high
FROM fits
