"""Split a frequency table into a bounded head held in task memory and a long tail that stays in Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_frequency_filter(df: DataFrame, count_col: str, limit: int) -> Column:
    """Return a predicate selecting at most `limit` rows with the highest values of the positive column `count_col`.

    The threshold comes from a log-scale histogram with eight buckets per doubling, which avoids a sort and never
    splits ties.
    """
    bucket = F.floor(8 * F.log2(count_col))
    cumulative_rows = 0
    for bucket_id, bucket_size in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > limit:
            return bucket > bucket_id
    return F.lit(True)
