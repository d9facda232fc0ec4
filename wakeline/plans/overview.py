"""An example SQL model over the warehouse's views, to use as a template for your own."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

VESSEL_DAY_MODEL = """
WITH day_hours AS (
    SELECT user_id,
           sum(messages_count) AS day_messages,
           count(*) AS day_hours,
           min_by(hour, struct(-messages_count, hour)) AS busiest_hour
    FROM vessel_activity
    WHERE day = :day
    GROUP BY user_id
),
day_lags AS (
    SELECT user_id, avg(lag_ms) AS day_avg_lag_ms
    FROM stg_position_reports
    WHERE day = :day
    GROUP BY user_id
)
SELECT user_id,
       last_seen_at,
       total_messages,
       coalesce(day_messages, 0) AS day_messages,
       coalesce(day_hours, 0) AS day_hours,
       busiest_hour,
       day_avg_lag_ms
FROM vessel_last_position
LEFT JOIN day_hours USING (user_id)
LEFT JOIN day_lags USING (user_id)
"""


def vessel_day(spark: SparkSession, day: date) -> DataFrame:
    """Return one row of reporting statistics per vessel for a UTC day. Call `Warehouse.register_views` first."""
    return spark.sql(VESSEL_DAY_MODEL, args={"day": day})
