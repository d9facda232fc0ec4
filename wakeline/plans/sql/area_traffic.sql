-- uses: steps
SELECT date_trunc('hour', produced_at) AS hour, floor(latitude)::INTEGER AS south, floor(longitude)::INTEGER AS west,
       count(DISTINCT user_id) AS vessels, count(*) AS fixes, coalesce(sum(metres) FILTER (seconds <= 1800), 0) AS distance_m
FROM steps
GROUP BY 1, 2, 3
