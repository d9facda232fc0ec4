-- The vessels, fixes and distance in each square of one degree, hour by hour, with late reports and corrections.
-- A step of up to half an hour belongs to the fix that it starts from, and may end on the next day.
-- key: hour, south, west
-- time: hour
-- update: daily
-- follows: position_reports
-- overlap: 1
-- check: vessels BETWEEN 1 AND fixes
WITH measured AS (
    SELECT user_id,
           utc_hour(produced_at) AS hour,
           CAST(floor(latitude) AS INT) AS south,
           CAST(floor(longitude) AS INT) AS west,
           seconds_between(produced_at, next_at) AS step_seconds,
           distance_m(latitude, longitude, next_latitude, next_longitude) AS step_m
    FROM fix_steps()
),
by_vessel AS (
    SELECT hour, south, west, count(*) AS fixes, sum(if(step_seconds <= 1800, step_m, 0)) AS distance_m
    FROM measured
    GROUP BY hour, south, west, user_id
)
SELECT hour, south, west, count(*) AS vessels, sum(fixes) AS fixes, sum(distance_m) AS distance_m
FROM by_vessel
GROUP BY hour, south, west
