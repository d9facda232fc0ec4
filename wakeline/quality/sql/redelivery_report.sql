-- uses: raw
SELECT produced_at::DATE AS day, sum(copies)::BIGINT AS stored_rows, count(*) AS reports, count(*) FILTER (copies > 1) AS repeated_reports,
       count(*) FILTER (contents > 1) AS conflicting_reports, max(copies) AS max_versions
FROM (
    SELECT user_id, produced_at, sum(copies)::BIGINT AS copies, count(*) AS contents
    FROM (SELECT * EXCLUDE (consumed_at), count(*) AS copies FROM raw GROUP BY ALL) GROUP BY user_id, produced_at
)
GROUP BY ALL
