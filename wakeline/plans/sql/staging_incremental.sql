-- uses: taken
SELECT * EXCLUDE (run_no) FROM taken QUALIFY run_no = max(run_no) OVER (PARTITION BY user_id, produced_at)
