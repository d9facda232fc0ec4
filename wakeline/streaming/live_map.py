"""A live map served directly from the streaming state store, with no intermediate table.

A table with one row per vessel must be rewritten for every micro-batch. Here the rows stay off-heap in Spark's RocksDB
state store, and each batch writes only the updated vessels to the changelog. Spark's state data source exposes the
checkpoint as a DataFrame in any session, even while the stream is running.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.versions import deduplicate_by_key
from wakeline.schemas import RAW_SCHEMA
from wakeline.session import changed_settings
from wakeline.sources.files import Folder
from wakeline.sources.streams import start_state_only_query
from wakeline.streaming.tables import aggregate_vessel_state, extract_positions

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_live_map(
    raw: DataFrame, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each vessel's latest values from a stream of raw rows in the state store under `checkpoint`."""
    with changed_settings(raw.sparkSession, _STATE_STORE_SETTINGS):
        return start_state_only_query(aggregate_vessel_state(raw), checkpoint, every)


def list_completed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """List the IDs of batches whose state is still readable, oldest first. Spark retains the last 100 by default."""
    commit_files = (
        name.removeprefix("commits/")
        for name in Folder(spark, checkpoint).glob("commits/*")
    )
    return sorted(int(name) for name in commit_files if name.isdigit())


def read_positions(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Read each vessel's position as of `batch_id` (default: the last completed batch). Empty until a batch completes."""
    batch_ids = list_completed_batches(spark, checkpoint)
    if not batch_ids:
        return extract_positions(_create_empty_state(spark))
    return _read_positions_from_state(
        spark, checkpoint, batchId=batch_ids[-1] if batch_id is None else batch_id
    )


def read_changes(
    spark: SparkSession, checkpoint: str, after_batch_id: int, end_batch_id: int
) -> DataFrame:
    """Read positions as of `end_batch_id` for vessels updated after `after_batch_id`, for incremental map refreshes.

    Only the changelogs of those batches are read, regardless of fleet size.
    """
    if end_batch_id <= after_batch_id:
        return extract_positions(_create_empty_state(spark))
    changes_df = _read_positions_from_state(
        spark,
        checkpoint,
        readChangeFeed=True,
        changeStartBatchId=after_batch_id + 1,
        changeEndBatchId=end_batch_id,
    )
    return deduplicate_by_key(changes_df, ["user_id"], ["rows_received"])


def _read_positions_from_state(
    spark: SparkSession, checkpoint: str, **options
) -> DataFrame:
    """Read positions from the state store, which holds the `aggregate_vessel_state` values in order but unnamed."""
    state_df = spark.read.format("statestore").options(**options).load(str(checkpoint))
    value_schema = _create_empty_state(spark).drop("user_id").schema.toNullable()
    return extract_positions(
        state_df.withColumn("value", F.col("value").cast(value_schema)).select(
            "key.user_id", "value.*"
        )
    )


def _create_empty_state(spark: SparkSession) -> DataFrame:
    return aggregate_vessel_state(spark.createDataFrame([], RAW_SCHEMA))
