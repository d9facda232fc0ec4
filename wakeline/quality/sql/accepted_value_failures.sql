-- uses: bad_codes
SELECT column_name, bad_value, count(*) AS stored_rows, count(DISTINCT user_id) AS vessels,
       min(produced_at) AS first_at, max(produced_at) AS last_at
FROM bad_codes GROUP BY ALL
