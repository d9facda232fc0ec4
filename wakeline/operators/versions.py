"""Deduplication of records that have multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each key.

    Spark applies the top-1 limit both before and after the shuffle, so each task shuffles one row per key
    regardless of the number of duplicates. List the most selective key column first for a faster sort.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def last_non_null(col_name: str, order_by: Column) -> Column:
    """Return an aggregate expression for the column's last non-null value, ordered by `order_by`."""
    return F.max_by(col_name, F.when(F.col(col_name).isNotNull(), order_by)).alias(
        col_name
    )
