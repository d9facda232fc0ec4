-- uses: staged
SELECT user_id, strftime(produced_at, '%Y%m')::INTEGER AS yyyymm, sum(lasts) AS hours,
       sum(engine_kw * least(greatest((sog / design_speed_kn) ^ 3, 0), 1) * lasts) AS energy_kwh, 0.6 * energy_kwh AS co2_kg
FROM (SELECT *, (epoch_us(lead(produced_at) OVER (PARTITION BY user_id ORDER BY produced_at)) - epoch_us(produced_at)) / 3.6e9 AS lasts FROM staged)
JOIN vessel_registry USING (user_id)
WHERE engine_kw > 0 AND design_speed_kn > 0 AND isfinite(design_speed_kn) AND sog IS NOT NULL AND lasts <= 0.5
GROUP BY 1, 2
