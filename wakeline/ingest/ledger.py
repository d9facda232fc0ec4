"""An audited relay that records each feed message's drop reason or its topic partition and offset.

The ledger acts as a write-ahead log: each batch is committed atomically with its offsets and the topic's new end
position, and then published. Consumers therefore only see final offsets, and a batch interrupted between the two steps
is published from the ledger when the relay restarts.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geo import Box
from wakeline.ingest.feed import (
    HOME_AREA,
    POSITION_REPORT,
    decode_messages,
    is_in_any_area,
)
from wakeline.ingest.topic import record_payload
from wakeline.operators.numbering import numbered
from wakeline.plans.warehouse import Warehouse
from wakeline.sources.scratch import cached
from wakeline.sources.streams import start_batches
from wakeline.sources.table import Layout, Marks, Table
from wakeline.sources.topics import NumberedTopic

FEED_LEDGER = Layout(
    "feed_ledger",
    "received_at timestamp, payload string, outcome string, user_id string, topic_partition int, record_offset bigint",
    ("received_at",),
    "received_at",
)
PUBLISHED = "published"

_TOPIC_POSITION_COLUMNS = ["topic_partition", "record_offset"]
_LAST_BATCH = "first record of the last batch"
_END = "records"


def classify_messages(
    messages: DataFrame, areas: Sequence[Box] = (HOME_AREA,)
) -> DataFrame:
    """Label each message with an `outcome`: unreadable, other_type, faulty, outside_area or published.

    `user_id` and the topic `record` are populated only for messages to be published.
    """
    outcome = (
        F.when(F.col("reason").isin("malformed", "no_type"), "unreadable")
        .when(~F.col("message_type").eqNullSafe(POSITION_REPORT), "other_type")
        .when(F.col("reason").isNotNull(), "faulty")
        .when(is_in_any_area(areas), PUBLISHED)
        .otherwise("outside_area")
    )
    classified = _decode_reports(messages).withColumn("outcome", outcome)
    is_published = F.col("outcome") == PUBLISHED
    return classified.select(
        "received_at",
        "payload",
        "outcome",
        F.when(is_published, F.col("user_id")).alias("user_id"),
        F.when(is_published, record_payload()).alias("record"),
    )


def start_audited_relay(
    feed: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    areas: Sequence[Box] = (HOME_AREA,),
    trigger_interval: timedelta | None = None,
    partitions: int = 4,
) -> StreamingQuery:
    """Publish the `feed` stream's reports to the warehouse's numbered topic, and write every message to `feed_ledger`.

    `partitions` applies only when creating the topic. Ingesting from it stores each record's partition and offset in
    the raw table.
    """
    ledger = warehouse.table(FEED_LEDGER)
    topic = warehouse.numbered_topic
    topic.create(partitions)
    _recover_last_batch(ledger, topic)

    def write_batch(batch: DataFrame, marks: Marks) -> None:
        start_seq = ledger.mark(_END) or 0
        is_published = F.col("outcome") == PUBLISHED
        with cached(batch) as classified, numbered(
            classified.filter(is_published), "number", start_seq
        ) as (accepted, count):
            with_offsets = accepted.withColumns(topic.place(F.col("number")))
            entries = with_offsets.unionByName(
                classified.filter(~is_published), allowMissingColumns=True
            )
            ledger.append_batch(
                entries, {**marks, _LAST_BATCH: start_seq, _END: start_seq + count}
            )
            if count:
                topic.publish(
                    with_offsets.withColumn("payload", F.col("record")), start_seq
                )

    return start_batches(
        classify_messages(feed, areas),
        write_batch,
        [ledger],
        checkpoint,
        trigger_interval,
    )


def reconcile(
    warehouse: Warehouse, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return ledger entries received in a time range, with outcome `stored` for those found in the raw table.

    A message that remains `published` has not been ingested yet, or its row has since been compacted away or expired.
    """
    raw = warehouse.raw.read(since, until)
    stored = (
        raw.select(
            *_TOPIC_POSITION_COLUMNS,
            "user_id",
            F.col("produced_at").alias("received_at")
        )
        .dropna()
        .distinct()
    )
    entries = warehouse.table(FEED_LEDGER).read(since, until)
    is_published = F.col("outcome") == PUBLISHED
    # Dropped messages have no partition or offset, so exclude them from the join to avoid shuffling them.
    joined = entries.filter(is_published).join(
        stored.withColumn("is_stored", F.lit(True)), stored.columns, "left"
    )
    reconciled = joined.withColumn(
        "outcome", F.when(F.col("is_stored"), "stored").otherwise(PUBLISHED)
    )
    return entries.filter(~is_published).union(reconciled.select(FEED_LEDGER.columns))


def _decode_reports(messages: DataFrame) -> DataFrame:
    return decode_messages(messages).withColumn("produced_at", F.col("received_at"))


def _recover_last_batch(ledger: Table, topic: NumberedTopic) -> None:
    start_seq = ledger.mark(_LAST_BATCH)
    end_seq = ledger.mark(_END)
    if start_seq != end_seq and not topic.has_batch(start_seq):
        messages = (
            ledger.read()
            .filter(topic.number() >= start_seq)
            .select("received_at", "payload", *_TOPIC_POSITION_COLUMNS)
        )
        topic.publish(
            _decode_reports(messages).select(
                *_TOPIC_POSITION_COLUMNS, record_payload()
            ),
            start_seq,
        )
