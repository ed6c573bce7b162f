WITH latest AS (
    SELECT * FROM claim_revisions
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_revision_id FROM claims ANTI JOIN latest USING (claim_id)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, changed_at, is_deleted), revision_id AS last_revision_id FROM latest WHERE NOT is_deleted
