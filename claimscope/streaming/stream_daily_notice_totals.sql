WITH notices AS (
    SELECT DISTINCT *, received_at > reported_at + INTERVAL 24 HOURS AS is_late
    FROM claim_notices
    WHERE reported_at IS NOT NULL
)
SELECT reported_at::DATE AS report_date, region,
       count(*) FILTER (NOT is_late) AS on_time_notices,
       count(*) FILTER (is_late) AS late_notices,
       sum(if(NOT is_late AND isfinite(initial_reserve), initial_reserve, 0)) AS on_time_reserve
FROM notices
GROUP BY report_date, region
