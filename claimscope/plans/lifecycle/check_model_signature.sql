WITH types AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE claim_notices)
), nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM claim_notices) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), audited AS (
    SELECT field_id, model_name, model_version, column_name, actual_type, null_rows,
           CASE WHEN actual_type IS NULL THEN 'missing'
                WHEN actual_type <> data_type THEN 'wrong_type'
                WHEN is_required AND null_rows > 0 THEN 'has_nulls'
                ELSE 'ok' END AS status
    FROM model_signatures LEFT JOIN (FROM types JOIN nulls USING (column_name)) USING (column_name)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY model_name, model_version) AS version_passes FROM audited
