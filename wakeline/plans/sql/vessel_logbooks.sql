-- uses: staged, hours
SELECT user_id, reports, active_hours, busiest_hour_reports, first_seen_at, last_seen_at, max_speed, avg_speed
FROM (
    SELECT user_id, count(*) AS reports, min(produced_at) AS first_seen_at, max(produced_at) AS last_seen_at,
           max(sog) AS max_speed, avg(sog) AS avg_speed
    FROM staged GROUP BY user_id
) JOIN (SELECT user_id, count(*) AS active_hours, max(messages_count) AS busiest_hour_reports FROM hours GROUP BY user_id) USING (user_id)
