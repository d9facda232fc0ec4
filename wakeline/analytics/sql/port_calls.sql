-- uses: calls
SELECT * FROM calls
