-- uses: cleaned
SELECT user_id, arg_min(latitude, age) AS latitude, arg_min(longitude, age) AS longitude, arg_min(sog, age) AS sog,
       arg_min(cog, age) AS cog, arg_min(navigational_status, age) AS navigational_status, arg_min(true_heading, age) AS true_heading,
       max(produced_at) AS last_seen_at, count(*) AS rows_received
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY produced_at DESC, version_no) AS age FROM cleaned)
GROUP BY user_id
