WITH used AS (
    SELECT claim_type, date_trunc('quarter', incident_date)::DATE AS incident_quarter, reported_on, total_claim_cost,
        CASE WHEN isfinite(initial_reserve) THEN initial_reserve END AS reserve,
        CASE WHEN settled_on >= reported_on AND isfinite(total_claim_cost) THEN settled_on END AS settles_on
    FROM claims JOIN claim_dates USING (claim_id)
    WHERE incident_date BETWEEN DATE '2025-12-31' - 1799 AND DATE '2025-12-31'
        AND reported_on BETWEEN incident_date AND DATE '2025-12-31'
), aged AS (
    SELECT used.*, age::INT AS development_quarter,
        (incident_quarter + to_months(3 * age::INT + 3))::DATE - 1 AS quarter_end
    FROM used, range(21) ages(age)
), triangles AS (
    SELECT claim_type, incident_quarter, development_quarter,
        count(*) FILTER (reported_on <= quarter_end) AS reported_claims,
        count(*) FILTER (settles_on <= quarter_end) AS settled_claims,
        coalesce(sum(total_claim_cost) FILTER (settles_on <= quarter_end), 0) AS paid,
        coalesce(sum(
            CASE WHEN settles_on <= quarter_end THEN total_claim_cost WHEN reported_on <= quarter_end THEN reserve END
        ), 0) AS incurred
    FROM aged
    WHERE quarter_end <= DATE '2025-12-31'
    GROUP BY ALL
), factors AS (
    SELECT a.claim_type, a.development_quarter AS step,
        sum(b.reported_claims) / sum(a.reported_claims) AS claims_factor, sum(a.reported_claims) > 0 AS has_claims,
        sum(b.incurred) / sum(a.incurred) AS cost_factor, sum(a.incurred) > 0 AND sum(b.incurred) > 0 AS has_cost
    FROM triangles a JOIN triangles b ON a.claim_type IS NOT DISTINCT FROM b.claim_type
        AND a.incident_quarter = b.incident_quarter AND a.development_quarter + 1 = b.development_quarter
    GROUP BY ALL
), latest AS (
    SELECT * FROM triangles
    QUALIFY development_quarter = max(development_quarter) OVER (PARTITION BY claim_type, incident_quarter)
), ultimates AS (
    SELECT latest.claim_type, incident_quarter, reported_claims, paid, incurred,
        reported_claims * product(CASE WHEN has_claims THEN claims_factor ELSE 1 END) AS ultimate_claims,
        incurred * product(CASE WHEN has_cost THEN cost_factor ELSE 1 END) AS ultimate_cost
    FROM latest LEFT JOIN factors
        ON latest.claim_type IS NOT DISTINCT FROM factors.claim_type AND step >= development_quarter
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, greatest(ultimate_claims - reported_claims, 0) AS unreported_claims,
    greatest(ultimate_claims - reported_claims, 0) * ultimate_cost / ultimate_claims AS unreported_cost
FROM ultimates
