-- uses: fixes
-- Each fix with the step to its vessel's next one.
SELECT *, (epoch_us(next_at) - epoch_us(produced_at)) / 1e6 AS seconds,
       2 * 6371000 * asin(sqrt(sin(radians(next_latitude - latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(next_latitude)) * sin(radians(next_longitude - longitude) / 2) ^ 2)) AS metres
FROM (
    SELECT *, lag(produced_at) OVER track AS previous_at, lead(produced_at) OVER track AS next_at,
           lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
    FROM fixes WINDOW track AS (PARTITION BY user_id ORDER BY produced_at)
)
