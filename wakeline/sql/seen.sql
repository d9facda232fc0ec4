-- uses: cleaned
-- The staged reports as each of three refreshes would see them.
SELECT run_no, cleaned.* EXCLUDE (version_no)
FROM cleaned
JOIN (VALUES (1, TIMESTAMP '2025-03-01 00:00'), (2, TIMESTAMP '2025-03-01 00:15'), (3, TIMESTAMP 'infinity')) cuts(run_no, until)
  ON consumed_at <= until
QUALIFY version_no = min(version_no) OVER (PARTITION BY run_no, user_id, produced_at)
