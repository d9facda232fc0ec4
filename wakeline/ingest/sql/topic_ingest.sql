-- uses: topic_rows
SELECT *, strftime(produced_at, '%Y%m')::INTEGER AS yyyymm FROM topic_rows
