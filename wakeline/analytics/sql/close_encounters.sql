-- uses: meetings
SELECT user_a, user_b, met_at::DATE AS day, count(*) AS meetings, min(met_at) AS first_at, min(metres) AS min_distance_m
FROM meetings GROUP BY ALL
