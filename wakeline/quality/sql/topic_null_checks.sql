-- uses: report_fields, topic_documents
SELECT field_name, count(document) AS checked_rows,
       count(document) FILTER (coalesce(json_type(document, '$.' || field_name), 'NULL') = 'NULL') AS null_rows, null_rows = 0 AS passed
FROM report_fields LEFT JOIN topic_documents ON true GROUP BY field_name
