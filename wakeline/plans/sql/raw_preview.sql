-- uses: raw
SELECT row_number() OVER (ORDER BY produced_at DESC, user_id, longitude, latitude, cog, sog, true_heading, navigational_status)::INTEGER AS row_no,
       user_id, longitude, latitude, cog, sog, true_heading, navigational_status
FROM raw QUALIFY row_no <= 1000
