-- uses: versions
SELECT * EXCLUDE (version_no) FROM versions WHERE version_no = 1
