-- uses: raw
SELECT user_id, produced_at, consumed_at, latitude, longitude, min(box_id) AS box_id, count(*) AS boxes
FROM (SELECT *, row_number() OVER () AS row_no FROM raw)
JOIN subscription_boxes
  ON latitude BETWEEN least(lat_1, lat_2) AND greatest(lat_1, lat_2) AND longitude BETWEEN least(lon_1, lon_2) AND greatest(lon_1, lon_2)
GROUP BY row_no, user_id, produced_at, consumed_at, latitude, longitude
