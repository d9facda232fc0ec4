-- uses: calls
WITH months AS (
    SELECT port_id, coalesce(vessel_type, 'unknown') AS vessel_type, date_trunc('month', arrived_at) AS month, count(*) AS calls,
           avg(epoch_us(departed_at) - epoch_us(arrived_at)) / 6e7 AS avg_dwell_minutes
    FROM calls LEFT JOIN vessel_registry USING (user_id) GROUP BY 1, 2, 3
)
SELECT m.port_id, m.vessel_type, strftime(m.month, '%Y%m')::INTEGER AS yyyymm, m.calls, m.avg_dwell_minutes,
       coalesce(earlier.calls, 0) AS previous_calls
FROM months m LEFT JOIN months earlier
  ON earlier.port_id = m.port_id AND earlier.vessel_type = m.vessel_type AND earlier.month = m.month - INTERVAL 1 MONTH
