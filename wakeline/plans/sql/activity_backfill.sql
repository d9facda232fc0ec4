-- uses: hours
SELECT hours.*, previous_count
FROM hours JOIN (
    SELECT user_id, date_trunc('hour', produced_at) AS hour,
           count(DISTINCT produced_at) FILTER (consumed_at <= TIMESTAMP '2025-02-28 23:30') AS previous_count
    FROM raw GROUP BY ALL HAVING max(consumed_at) > TIMESTAMP '2025-02-28 23:30'
) USING (user_id, hour)
