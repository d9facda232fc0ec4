-- uses: feed_reports, status_labels
SELECT user_id AS ship_id, arg_max(longitude, received_at) AS longitude, arg_max(latitude, received_at) AS latitude,
       arg_max(nullif(cog::FLOAT, 360::FLOAT), received_at) AS cog, arg_max(nullif(sog::FLOAT, 102.3::FLOAT), received_at) AS sog,
       arg_max(nullif(true_heading, 511), received_at) AS true_heading,
       arg_max(coalesce(label, 'Not defined'), received_at) AS navigational_status, max(received_at) AS last_seen_at,
       count(*) AS total_messages, count(DISTINCT date_trunc('hour', received_at)) AS active_hours,
       max(received_at) >= TIMESTAMP '2025-02-28 23:30' AS is_fresh
FROM (SELECT * FROM feed_reports QUALIFY row_number() OVER (PARTITION BY user_id, received_at ORDER BY feed_reports DESC) = 1)
LEFT JOIN status_labels ON code = navigational_status
GROUP BY user_id
