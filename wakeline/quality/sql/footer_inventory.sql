-- uses: raw, bad_codes
SELECT produced_at::DATE AS day, count(*) AS stored_rows,
       sum(len(list_filter(json_type(to_json(raw), '$.*'), lambda kind: kind = 'NULL')))::BIGINT AS null_values,
       min(message_id) AS min_message_id, max(message_id) AS max_message_id,
       min(navigational_status) AS min_navigational_status, max(navigational_status) AS max_navigational_status,
       min(special_manoeuvre_indicator) AS min_special_manoeuvre_indicator, max(special_manoeuvre_indicator) AS max_special_manoeuvre_indicator,
       null_values = 0 AND NOT bool_or(produced_at::DATE IN (SELECT produced_at::DATE FROM bad_codes)) AS passes_tests
FROM raw GROUP BY 1
