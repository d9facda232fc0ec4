-- uses: staged
SELECT user_id, max(produced_at) AS last_seen_at, count(*) AS total_messages, count(hour) AS day_messages,
       count(DISTINCT hour) AS day_hours, first(hour ORDER BY in_hour DESC, hour) FILTER (hour IS NOT NULL) AS busiest_hour,
       avg(lag_ms) FILTER (hour IS NOT NULL) AS day_avg_lag_ms
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, hour) AS in_hour
    FROM (SELECT *, CASE WHEN produced_at::DATE = DATE '2025-02-28' THEN date_trunc('hour', produced_at) END AS hour FROM staged)
)
GROUP BY user_id
