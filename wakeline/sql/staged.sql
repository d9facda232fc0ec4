-- uses: cleaned
SELECT * EXCLUDE (version_no) FROM cleaned WHERE version_no = 1
