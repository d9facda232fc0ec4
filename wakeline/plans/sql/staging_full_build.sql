-- uses: staged
SELECT * FROM staged
