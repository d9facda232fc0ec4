-- uses: hours
SELECT * FROM hours
