-- uses: taken
WITH staging AS (
    SELECT user_id, produced_at, min(run_no) AS staged_in FROM taken GROUP BY ALL
),
activity AS (
    SELECT user_id, date_trunc('hour', produced_at) AS hour, count(*) AS messages
    FROM staging WHERE staged_in = 1 OR produced_at >= TIMESTAMP '2025-02-28 23:00' GROUP BY ALL
),
newest AS (
    SELECT user_id, max(produced_at) AS last_seen_at, count(*) AS total_messages
    FROM (SELECT * FROM taken QUALIFY run_no = max(run_no) OVER (PARTITION BY user_id)) GROUP BY ALL
)
SELECT user_id, staged_reports, count(hour) AS activity_hours, count(*) FILTER (hour < TIMESTAMP '2025-03-01') AS complete_hours,
       coalesce(sum(messages), 0)::BIGINT AS activity_messages, last_seen_at, total_messages
FROM (SELECT user_id, count(*) AS staged_reports FROM staging GROUP BY ALL)
LEFT JOIN activity USING (user_id) LEFT JOIN newest USING (user_id)
GROUP BY ALL
