-- uses: reports
SELECT *, strftime(produced_at, '%Y%m')::INTEGER AS yyyymm FROM reports
