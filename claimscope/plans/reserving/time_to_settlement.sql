WITH used AS (
    SELECT claim_type, total_claim_cost IS NOT NULL AND settled_on <= DATE '2025-12-31' AS is_settled,
        (CASE WHEN is_settled THEN settled_on ELSE DATE '2025-12-31' END - reported_on)::INT AS duration_days
    FROM claims JOIN claim_dates USING (claim_id)
    WHERE reported_on BETWEEN DATE '2025-12-31' - 1799 AND DATE '2025-12-31'
        AND (total_claim_cost IS NULL OR settled_on >= reported_on)
), counted AS (
    SELECT DISTINCT claim_type, duration_days,
        count(*) OVER (PARTITION BY claim_type ORDER BY duration_days DESC) AS at_risk,
        count(*) FILTER (is_settled) OVER (PARTITION BY claim_type, duration_days) AS settled_claims
    FROM used
)
SELECT *, product(1 - settled_claims / at_risk) OVER (PARTITION BY claim_type ORDER BY duration_days) AS open_share
FROM counted
WHERE settled_claims > 0
