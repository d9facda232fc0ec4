-- uses: reports
SELECT user_id, produced_at, latitude, longitude,
       CASE WHEN latitude = 91 AND longitude = 181 THEN 'not_available' ELSE 'out_of_range' END AS reason
FROM reports WHERE abs(latitude) > 90 OR abs(longitude) > 180
