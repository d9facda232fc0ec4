-- uses: staged
SELECT user_id, date_trunc('hour', produced_at) AS hour, count(*) AS messages_count,
       avg(sog) AS avg_speed, min(sog) AS min_speed, max(sog) AS max_speed
FROM staged GROUP BY ALL
