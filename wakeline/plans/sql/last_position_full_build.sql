-- uses: last_positions
SELECT * FROM last_positions
