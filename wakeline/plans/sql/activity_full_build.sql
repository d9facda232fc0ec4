-- uses: hours
SELECT *, hour < TIMESTAMP '2025-03-01 00:00' AS is_complete FROM hours
