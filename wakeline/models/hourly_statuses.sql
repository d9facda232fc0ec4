-- The vessels and reports under each status, hour by hour. Each run starts again at the newest hour that is stored.
-- key: hour, navigational_status
-- time: hour
-- update: incremental
-- check: vessels BETWEEN 1 AND reports
WITH labelled AS (
    SELECT user_id,
           utc_hour(produced_at) AS hour,
           status_label(navigational_status) AS navigational_status,
           known_sog(sog) AS speed
    FROM latest_reports(:high_water_mark)
)
SELECT hour, navigational_status, count(DISTINCT user_id) AS vessels, count(*) AS reports, avg(speed) AS avg_speed
FROM labelled
GROUP BY hour, navigational_status
