WITH events AS (
    SELECT claim_id, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted,
        store_id, brand, region, store_age_years, incident_date, claim_type, initial_reserve, total_claim_cost, is_litigated
    FROM claims
    UNION ALL
    SELECT claim_id, revision_id, changed_at, is_deleted,
        store_id, brand, region, store_age_years, incident_date, claim_type, initial_reserve, total_claim_cost, is_litigated
    FROM claim_revisions
    QUALIFY row_number() OVER (PARTITION BY claim_id, changed_at ORDER BY revision_id DESC) = 1
), states AS (
    SELECT *, CASE WHEN NOT is_deleted THEN struct_pack(
        store_id, brand, region, store_age_years, incident_date, claim_type, initial_reserve, total_claim_cost, is_litigated
    ) END AS state
    FROM events
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM changes
)
SELECT claim_id, row_number() OVER (PARTITION BY claim_id ORDER BY changed_at NULLS FIRST)::INT AS version_no,
    revision_id, changed_at AS valid_from, valid_to,
    store_id, brand, region, store_age_years, incident_date, claim_type, initial_reserve, total_claim_cost, is_litigated
FROM periods
WHERE NOT is_deleted
