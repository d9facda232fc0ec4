-- uses: calls
WITH stays AS (
    SELECT *, greatest(arrived_at, hour) AS since, least(departed_at, hour + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', arrived_at), departed_at, INTERVAL 1 HOUR)) AS hour FROM calls)
)
SELECT port_id, hour, count(*) FILTER (arrived_at >= hour) AS arrivals, count(DISTINCT user_id) AS vessels,
       max((SELECT count(*) FROM calls WHERE calls.port_id = stays.port_id AND since BETWEEN calls.arrived_at AND calls.departed_at)) AS peak_vessels,
       sum(epoch_us(until) - epoch_us(since)) / 1e6 AS occupied_seconds
FROM stays GROUP BY port_id, hour
