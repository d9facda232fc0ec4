-- uses: staged
SELECT * FROM staged WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
