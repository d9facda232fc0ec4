-- uses: last_positions, status_labels
SELECT *, row_number() OVER (ORDER BY vessel_cnt DESC, navigational_status)::INTEGER AS slice_no
FROM (
    SELECT coalesce(label, 'Not defined') AS navigational_status, count(*) AS vessel_cnt
    FROM last_positions LEFT JOIN status_labels ON code = last_positions.navigational_status
    WHERE last_seen_at >= TIMESTAMP '2025-02-28 23:30' GROUP BY 1
)
