-- uses: seen
SELECT user_id, arg_max(latitude, produced_at) AS latitude, arg_max(longitude, produced_at) AS longitude,
       arg_max(sog, produced_at) AS sog, arg_max(cog, produced_at) AS cog,
       arg_max(navigational_status, produced_at) AS navigational_status, arg_max(true_heading, produced_at) AS true_heading,
       max(produced_at) AS last_seen_at, count(*) AS total_messages
FROM seen
WHERE produced_at > coalesce(
    (SELECT max(produced_at) FROM seen earlier WHERE earlier.user_id = seen.user_id AND earlier.run_no < seen.run_no),
    TIMESTAMP '-infinity'
)
GROUP BY user_id
