-- uses: last_positions, status_labels
SELECT user_id AS ship_id, longitude, latitude, cog, sog, true_heading, coalesce(label, 'Not defined') AS navigational_status
FROM last_positions LEFT JOIN status_labels ON code = last_positions.navigational_status
