-- uses: fixes, status_labels
SELECT user_id, produced_at, latitude, longitude, sog, cog, coalesce(label, 'Not defined') AS navigational_status
FROM fixes LEFT JOIN status_labels ON code = fixes.navigational_status
WHERE user_id IN (SELECT user_id FROM staged WHERE navigational_status IN (2, 6, 14))
