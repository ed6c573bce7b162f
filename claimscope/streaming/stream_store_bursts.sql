WITH notices AS (
    SELECT DISTINCT notice_id, store_id, claim_id, reported_at
    FROM claim_notices
    WHERE store_id IS NOT NULL AND reported_at IS NOT NULL
), marked AS (
    SELECT *, if(reported_at <= lag(reported_at) OVER in_time + INTERVAL 60 MINUTES, 0, 1) AS opens
    FROM notices
    WINDOW in_time AS (PARTITION BY store_id ORDER BY reported_at, notice_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY store_id ORDER BY reported_at, notice_id) AS burst FROM marked
)
SELECT store_id,
       min(reported_at) AS first_reported_at,
       max(reported_at) AS last_reported_at,
       count(*) AS notices,
       count(DISTINCT claim_id) AS claims
FROM numbered
GROUP BY store_id, burst
HAVING count(DISTINCT claim_id) >= 2
