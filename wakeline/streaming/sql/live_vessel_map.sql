-- uses: cleaned, status_labels
SELECT user_id AS ship_id, arg_min(longitude, age) AS longitude, arg_min(latitude, age) AS latitude, arg_min(cog, age) AS cog,
       arg_min(sog, age) AS sog, arg_min(true_heading, age) AS true_heading,
       arg_min(coalesce(label, 'Not defined'), age) AS navigational_status, max(produced_at) AS last_seen_at, count(*) AS rows_received
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY produced_at DESC, version_no) AS age FROM cleaned) aged
LEFT JOIN status_labels ON code = aged.navigational_status
GROUP BY user_id
