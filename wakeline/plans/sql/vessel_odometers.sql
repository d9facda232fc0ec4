-- uses: steps
SELECT *, sum(distance_m) OVER (PARTITION BY user_id ORDER BY day) AS odometer_m FROM (
    SELECT user_id, produced_at::DATE AS day, count(*) AS fixes,
           coalesce(sum(seconds) FILTER (seconds <= 1800), 0) AS tracked_seconds,
           coalesce(sum(metres) FILTER (seconds <= 1800), 0) AS distance_m,
           count(*) FILTER (seconds > 1800) AS silences
    FROM steps GROUP BY 1, 2
)
