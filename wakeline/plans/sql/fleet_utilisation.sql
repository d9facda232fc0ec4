-- uses: steps, status_labels
SELECT user_id, produced_at::DATE AS day, coalesce(label, 'Not defined') AS navigational_status, count(*) AS fixes,
       coalesce(sum(steps.seconds) FILTER (steps.seconds <= 1800), 0) AS seconds,
       coalesce(sum(metres) FILTER (steps.seconds <= 1800), 0) AS distance_m, avg(sog) AS avg_speed
FROM steps LEFT JOIN status_labels ON code = steps.navigational_status
GROUP BY 1, 2, 3
