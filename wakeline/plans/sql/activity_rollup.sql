-- uses: staged
SELECT grain, CASE WHEN grain LIKE 'vessel%' THEN vessel END AS user_id,
       CASE WHEN grain LIKE '%day' THEN produced_at::DATE WHEN grain LIKE '%month' THEN date_trunc('month', produced_at)::DATE END AS period_start,
       count(DISTINCT vessel) AS vessels, count(DISTINCT (vessel, date_trunc('hour', produced_at))) AS active_hours,
       count(*) AS messages_count, avg(sog) AS avg_speed, min(sog) AS min_speed, max(sog) AS max_speed
FROM (
    SELECT user_id AS vessel, produced_at, sog, unnest(['vessel_day', 'vessel_month', 'fleet_day', 'fleet_month', 'total']) AS grain
    FROM staged
)
GROUP BY ALL
