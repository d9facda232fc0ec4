-- uses: steps
SELECT user_id, next_at::DATE AS day, count(*) AS steps, count(*) FILTER (jump) AS jumps,
       min(next_at) FILTER (jump) AS first_jump_at, max(metres) FILTER (jump) AS longest_jump_m
FROM (SELECT *, metres > 1000 AND metres / seconds > 102.2 * 1852 / 3600 AS jump FROM steps WHERE next_at IS NOT NULL)
GROUP BY ALL HAVING jumps > 0
