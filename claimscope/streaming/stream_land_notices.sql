SELECT DISTINCT notice_id, claim_id,
       CASE WHEN reported_at IS NULL THEN 'no_report_time'
            WHEN store_age_years IS NULL THEN 'no_store_age'
            ELSE 'accepted' END AS status,
       received_at::DATE AS received_on,
       length(narrative)::INT AS narrative_chars
FROM claim_notices
