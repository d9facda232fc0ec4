-- uses: seen
-- What each refresh takes: the reports at or after the newest one that an earlier refresh saw.
SELECT * FROM seen
WHERE produced_at >= coalesce((SELECT max(produced_at) FROM seen earlier WHERE earlier.run_no < seen.run_no), TIMESTAMP '-infinity')
