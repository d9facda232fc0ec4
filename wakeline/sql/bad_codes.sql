-- uses: raw
SELECT user_id, produced_at, column_name, bad_value::INTEGER AS bad_value
FROM (UNPIVOT raw ON message_id, navigational_status, special_manoeuvre_indicator INTO NAME column_name VALUE bad_value)
WHERE CASE column_name WHEN 'message_id' THEN bad_value NOT BETWEEN 1 AND 3
                       WHEN 'navigational_status' THEN bad_value NOT BETWEEN 0 AND 15
                       ELSE bad_value NOT BETWEEN 0 AND 2 END
