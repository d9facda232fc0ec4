-- Each vessel's daily time and distance by status. A step of up to half an hour belongs to the fix that it starts from.
-- key: user_id, day, navigational_status
-- check: seconds <= 1800 * fixes
WITH measured AS (
    SELECT user_id,
           utc_day(produced_at) AS day,
           status_label(navigational_status) AS navigational_status,
           known_sog(sog) AS speed,
           seconds_between(produced_at, next_at) AS step_seconds,
           distance_m(latitude, longitude, next_latitude, next_longitude) AS step_m
    FROM fix_steps()
)
SELECT user_id,
       day,
       navigational_status,
       count(*) AS fixes,
       sum(if(step_seconds <= 1800, step_seconds, 0)) AS seconds,
       sum(if(step_seconds <= 1800, step_m, 0)) AS distance_m,
       avg(speed) AS avg_speed
FROM measured
GROUP BY user_id, day, navigational_status
