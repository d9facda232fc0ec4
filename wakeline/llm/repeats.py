"""Replicate rows and salt duplicates without skewing work onto a single task.

Hash partitioning is only balanced when rows are distinct. Both operations expect a row hash column, `draw`, and use
only built-in functions. Results are independent of partitioning, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# Copies per replication block. A row that needs several blocks is spread across tasks.
BLOCK_ROWS = 256


def replicate_rows(df: DataFrame, index_col: str, max_count: int) -> DataFrame:
    """Replicate each row `count` times, with a 1-based index in `index_col`. Counts must not exceed `max_count`."""
    one = F.lit(1).cast("long")
    count = F.col("count")
    block_start = F.col("first")

    def explode_range(input_df: DataFrame, start: Column, end: Column) -> DataFrame:
        return input_df.withColumn(
            index_col, F.explode(F.when(start <= end, F.sequence(start, end)))
        ).drop("count", "first")

    if max_count <= BLOCK_ROWS:
        return explode_range(df, one, count)
    blocks_df = df.filter(count > BLOCK_ROWS).withColumn(
        "first", F.explode(F.sequence(one, count, one * BLOCK_ROWS))
    )
    # Set the partition count explicitly: AQE would size partitions by the blocks rather than by the exploded rows.
    blocks_df = blocks_df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "draw", "first"
    )
    exploded_blocks_df = explode_range(
        blocks_df, block_start, F.least(count, block_start + BLOCK_ROWS - 1)
    )
    return explode_range(df.filter(count <= BLOCK_ROWS), one, count).unionByName(
        exploded_blocks_df
    )


def salt_duplicate_rows(df: DataFrame, tolerated: int = 1) -> DataFrame:
    """Add `repeat`, a 1-based index among duplicate rows, and salt `draw` for all but the first.

    Only rows whose `id` (including null) occurs more than `tolerated` times are compared; the rest get `repeat` = 1. If
    there are no such ids, the only cost is counting the ids. Duplicate rows are pre-aggregated before the shuffle.
    """
    keyed_df = df.withColumn("key", F.xxhash64("id"))
    duplicate_keys_df = materialize(
        keyed_df.groupBy("key").count().filter(F.col("count") > tolerated)
    )
    max_count = duplicate_keys_df.agg(F.max("count")).first()[0]
    first_index = F.lit(1).cast("long")
    if max_count is None:
        return df.withColumn("repeat", first_index)
    candidates_df, passthrough_df = (
        lookup_join(
            keyed_df, duplicate_keys_df.select("key"), ["key"], how, spread_by=["draw"]
        ).drop("key")
        for how in ("left_semi", "left_anti")
    )
    numbered_df = replicate_rows(
        candidates_df.groupBy(*df.columns).count(), "repeat", max_count
    )
    salted_hash = F.when(F.col("repeat") > 1, F.xxhash64("draw", "repeat")).otherwise(
        F.col("draw")
    )
    return passthrough_df.withColumn("repeat", first_index).unionByName(
        numbered_df.withColumn("draw", salted_hash)
    )
