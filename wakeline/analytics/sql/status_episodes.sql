-- uses: reports
SELECT user_id, min(produced_at) AS started_at, max(produced_at) AS ended_at, navigational_status,
       lag(navigational_status) OVER (PARTITION BY user_id ORDER BY episode_no) AS previous_status, count(*) AS reports
FROM (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY produced_at) AS episode_no
    FROM (
        SELECT *, navigational_status = lag(navigational_status) OVER track
                  AND produced_at <= lag(produced_at) OVER track + INTERVAL 30 MINUTE AS continues
        FROM reports WINDOW track AS (PARTITION BY user_id ORDER BY produced_at)
    )
)
GROUP BY user_id, episode_no, navigational_status
