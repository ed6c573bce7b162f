SELECT n.notice_id, n.claim_id, r.revision_id, r.total_claim_cost,
       CASE WHEN isfinite(n.initial_reserve) AND n.initial_reserve > 0
            THEN r.total_claim_cost / n.initial_reserve END AS development_factor
FROM claim_notices n
LEFT JOIN (SELECT * FROM claim_revisions WHERE NOT is_deleted AND isfinite(total_claim_cost)) r
  ON r.claim_id = n.claim_id AND r.changed_at BETWEEN n.reported_at AND n.reported_at + INTERVAL 720 HOURS
WHERE n.reported_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n.notice_id ORDER BY r.changed_at, r.revision_id) = 1
