-- uses: raw
SELECT user_id, min(produced_at) AS started_at, max(produced_at) AS ended_at, count(*) AS reports,
       ended_at + INTERVAL 30 MINUTE < max(max(produced_at)) OVER () AS went_silent
FROM (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY produced_at) AS session_no
    FROM (
        SELECT *, produced_at <= lag(produced_at) OVER (PARTITION BY user_id ORDER BY produced_at) + INTERVAL 30 MINUTE AS continues
        FROM (SELECT DISTINCT user_id, produced_at FROM raw WHERE consumed_at <= produced_at + INTERVAL 1 HOUR)
    )
)
GROUP BY user_id, session_no
