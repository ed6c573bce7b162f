WITH split AS (
    SELECT line_id, line_text, string_split(line_text, '|') AS f FROM claim_exports
), judged AS (
    SELECT line_id, f,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN f[1] = 'claim_id' THEN 'header'
                WHEN len(f) <> 9 THEN 'field_count'
                WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}')
                          AND regexp_full_match(f[4], '(-?[0-9]{1,3})?')
                          AND (f[5] = '' OR (regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND coalesce(year(try_cast(f[5] AS DATE)), 0) BETWEEN 1900 AND 2999))
                          AND regexp_full_match(f[7], '(-?[0-9]{1,15}(\.[0-9]{1,2})?)?')
                          AND regexp_full_match(f[8], '(-?[0-9]{1,15}(\.[0-9]{1,2})?)?')
                          AND f[9] IN ('', '0', '1')) THEN 'bad_value' END AS fault
    FROM split
), good AS (
    SELECT line_id,
           try_cast(f[1] AS BIGINT) AS claim_id,
           nullif(f[2], '') AS brand,
           nullif(f[3], '') AS region,
           try_cast(f[4] AS INT) AS store_age_years,
           try_cast(f[5] AS DATE) AS incident_date,
           nullif(f[6], '') AS claim_type,
           try_cast(f[7] AS DOUBLE) AS initial_reserve,
           try_cast(f[8] AS DOUBLE) AS total_claim_cost,
           try_cast(f[9] AS INT) AS is_litigated
    FROM judged
    WHERE fault IS NULL
)
SELECT line_id,
       coalesce(fault, if(line_id = max(line_id) OVER (PARTITION BY claim_id), 'loaded', 'superseded')) AS status,
       good.* EXCLUDE (line_id)
FROM judged LEFT JOIN good USING (line_id)
