-- uses: reports
SELECT *, vessel_hours / sum(vessel_hours) OVER (PARTITION BY vessel_type) AS type_share
FROM (
    SELECT coalesce(vessel_type, 'unknown') AS vessel_type, isodow(produced_at)::INTEGER AS weekday, hour(produced_at)::INTEGER AS hour_of_day,
           count(DISTINCT (user_id, date_trunc('hour', produced_at))) AS vessel_hours, count(DISTINCT user_id) AS vessels
    FROM reports LEFT JOIN vessel_registry USING (user_id) GROUP BY 1, 2, 3
)
