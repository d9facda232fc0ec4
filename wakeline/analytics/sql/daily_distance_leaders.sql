-- uses: steps
SELECT day, row_number() OVER (PARTITION BY day ORDER BY distance_m DESC, user_id)::INTEGER AS place, user_id, distance_m, steps
FROM (
    SELECT next_at::DATE AS day, user_id, sum(metres) AS distance_m, count(*) AS steps
    FROM steps WHERE seconds <= 1800 AND metres / seconds <= 102.2 * 1852 / 3600 GROUP BY ALL
)
QUALIFY place <= 10
