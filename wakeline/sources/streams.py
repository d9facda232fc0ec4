"""Streaming sources and sinks.

Every streaming job takes a trigger interval that sets how often it polls for new input. If it is None, the job
processes all available data and stops; restarting it with the same checkpoint resumes where it left off.
"""

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.functions.clock import timestamp_lit
from wakeline.schemas import INPUT_SCHEMAS
from wakeline.sources.files import Folder
from wakeline.sources.inputs import estimate_input_bytes
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.table import Marks, Table
from wakeline.sources.topics import RECORD_SCHEMA, NumberedTopic

KAFKA_SCHEME = "kafka://"

# Approximate micro-batch size limits when processing a backlog.
MAX_BYTES_PER_BATCH = 16 * 1024**3
MAX_RECORDS_PER_BATCH = 100_000_000


def file_stream(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files that land in a folder, or match a glob pattern, as a stream."""
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    )
    return reader.load(str(path))


def input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # Use a glob pattern so the path can be either a single file or a folder.
    return file_stream(
        spark, f"{data_dir}/{{{table_name}}}.parquet", INPUT_SCHEMAS[table_name]
    )


def topic_stream(
    spark: SparkSession, topic: str, consumed_at: datetime | None = None
) -> DataFrame:
    """Read a topic's records as a stream. `topic` is a folder or a Kafka URI; see `kafka_options`.

    Records from a `NumberedTopic` have a partition and offset; plain JSON lines do not. Each record gets its
    micro-batch timestamp, or `consumed_at` if provided.
    """
    return as_topic_records(_topic_lines(spark, topic), consumed_at)


def arrival_stream(spark: SparkSession, topic: str) -> DataFrame:
    """Like `topic_stream`, but set `consumed_at` to the time each record arrived in the topic.

    Arrival time is independent of processing time, so job downtime does not cause records to be treated as late.
    """
    return as_topic_records(_topic_lines(spark, topic), F.col("timestamp"))


def kafka_options(topic: str, reading: bool) -> dict[str, str]:
    """Spark's options for `kafka://<servers>/<name>?<option>=<value>&...`, such as `kafka.group.id=loader`."""
    address, _, query_string = topic.removeprefix(KAFKA_SCHEME).partition("?")
    servers, _, topic_name = address.partition("/")
    read_options = {
        "subscribe": topic_name,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
    }
    return (
        {"kafka.bootstrap.servers": servers}
        | (read_options if reading else {"topic": topic_name})
        | dict(parse_qsl(query_string))
    )


def _topic_lines(spark: SparkSession, topic: str) -> DataFrame:
    if topic.startswith(KAFKA_SCHEME):
        return (
            spark.readStream.format("kafka")
            .options(**kafka_options(topic, reading=True))
            .load()
        )
    if (numbered_topic := NumberedTopic(spark, topic)).exists():
        return file_stream(spark, numbered_topic.pattern, RECORD_SCHEMA)
    return file_stream(spark, topic, "value string", "text").withColumns(
        {
            "offset": F.lit(None),
            "partition": F.lit(None),
            "timestamp": F.col("_metadata.file_modification_time"),
        }
    )


def as_topic_records(
    messages_df: DataFrame, consumed_at: datetime | Column | None = None
) -> DataFrame:
    """Map Kafka's `offset`, `partition` and `value` columns to the topic record schema."""
    if not isinstance(consumed_at, Column):
        consumed_at = (
            timestamp_lit(consumed_at) if consumed_at else F.current_timestamp()
        )
    return messages_df.select(
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("partition").cast("int").alias("topic_partition"),
        consumed_at.alias("consumed_at"),
        F.col("value").cast("string").alias("payload"),
    )


def start_publishing(
    payloads_df: DataFrame,
    topic: str,
    checkpoint: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Publish a stream's `payload` column: exactly once to a folder, at least once to Kafka."""
    writer = payloads_df.select(F.col("payload").alias("value")).writeStream
    if topic.startswith(KAFKA_SCHEME):
        writer = writer.format("kafka").options(**kafka_options(topic, reading=False))
    else:
        writer = writer.format("text").option("path", topic)
    return _start(writer, checkpoint, trigger_interval)


def start_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Marks], None],
    tables: Sequence[Table],
    checkpoint: str,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, marks)` to write each micro-batch to `tables`.

    Spark retries interrupted batches. The marks hold the query and batch IDs, so each table that
    `write_batch` passes them to commits the batch exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marks = {f"stream {query_id}": batch_id}
        if all(table.has_reached(marks) for table in tables):
            # The batch is already committed, but it must still be consumed for stateful operators to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, marks)
        for table in tables:
            table.tidy()

    return _start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )


def start_state_only_query(
    aggregated_df: DataFrame, checkpoint: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Run a streaming aggregation with a noop sink, only to maintain its state."""
    return _start(
        aggregated_df.writeStream.outputMode("update").format("noop"),
        checkpoint,
        trigger_interval,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while active_queries := [query for query in queries if query.isActive]:
            active_queries[0].awaitTermination(1)
            if any(query.exception() for query in queries):
                break
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()


def replay(
    history_df: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    arrival_column: str = "consumed_at",
    deliveries: int = 2,
) -> None:
    """Replay rows through a streaming job in `arrival_column` order, in at least `deliveries` similarly sized batches.

    Large inputs are split into more batches to stay within `MAX_BYTES_PER_BATCH`. `start_query(stream_df, checkpoint)`
    starts the job, which stops after each batch and resumes from its checkpoint.
    """
    spark = history_df.sparkSession
    deliveries = max(
        deliveries, math.ceil(estimate_input_bytes(history_df) / MAX_BYTES_PER_BATCH)
    )
    quantiles = [i / deliveries for i in range(1, deliveries)]
    arrival_micros = F.unix_micros(arrival_column)
    boundaries = (
        history_df.agg(
            F.percentile_approx(arrival_micros, quantiles, 500 * deliveries)
        ).collect()[0][0]
        if quantiles
        else None
    )
    batch_index = (
        F.size(F.filter(F.lit(boundaries), lambda boundary: boundary <= arrival_micros))
        if boundaries
        else F.lit(0)
    )

    folder = Folder(spark, create_scratch_folder(spark, "replay"))
    staging_dir = folder.reserve("waiting")
    landing_dir = folder.reserve("landing")
    history_df.withColumn("delivery", batch_index).write.partitionBy(
        "delivery"
    ).parquet(folder / staging_dir)
    folder.create_until_exit(landing_dir)
    for i in range(deliveries):
        if folder.exists(f"{staging_dir}/delivery={i}"):
            folder.move(f"{staging_dir}/delivery={i}", f"{landing_dir}/{i}")
        # Read each delivery as a single micro-batch, because its files are unordered.
        stream_df = (
            spark.readStream.schema(history_df.schema)
            .option("recursiveFileLookup", True)
            .parquet(folder / landing_dir)
        )
        await_queries(start_query(stream_df, folder / "checkpoint"))
    folder.discard(landing_dir)


def _start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )
