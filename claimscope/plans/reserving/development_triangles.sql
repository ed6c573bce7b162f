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
)
SELECT * FROM triangles
