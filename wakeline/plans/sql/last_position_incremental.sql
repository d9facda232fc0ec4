-- uses: taken
SELECT user_id, arg_max(latitude, produced_at) AS latitude, arg_max(longitude, produced_at) AS longitude,
       arg_max(sog, produced_at) AS sog, arg_max(cog, produced_at) AS cog,
       arg_max(navigational_status, produced_at) AS navigational_status, arg_max(true_heading, produced_at) AS true_heading,
       max(produced_at) AS last_seen_at, count(*) AS total_messages
FROM (SELECT * FROM taken QUALIFY run_no = max(run_no) OVER (PARTITION BY user_id))
GROUP BY user_id
