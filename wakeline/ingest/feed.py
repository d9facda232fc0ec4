"""Decode the raw feed's nested JSON messages and relay only the position reports to the topic."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geo import Box, point_from_columns
from wakeline.ingest.topic import record_payload
from wakeline.operators.columns import with_expensive_column
from wakeline.operators.decode import decode_json
from wakeline.schemas import REPORT_COLUMNS, REPORT_FIELDS, Field
from wakeline.sources.streams import start_batches, start_publishing
from wakeline.sources.table import Table

# Default subscription area: the waters around Istanbul.
HOME_AREA = Box(40.87, 28.69, 41.11, 29.14)

POSITION_REPORT = "PositionReport"


def _to_feed_field(field: Field) -> Field:
    """Adapt a field to the feed schema: the vessel id is numeric, and floats keep double precision until stored."""
    if field.name == "user_id":
        return field._replace(json_type="integer")
    return (
        field._replace(stored_type="double") if field.stored_type == "float" else field
    )


_MESSAGE_FIELDS = {
    "MessageType": Field("message_type", "MessageType", "any", "string"),
    **{
        f"Message.{POSITION_REPORT}.{field.feed_key}": _to_feed_field(field)
        for field in REPORT_FIELDS
    },
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding the report fields, `message_type` and a rejection `reason` (null if valid)."""
    is_report = F.col("message_type") == POSITION_REPORT
    has_invalid_field = reduce(or_, (F.col(name).isNull() for name in REPORT_COLUMNS))
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.array_contains("absent", "message_type"), "no_type")
        .when(is_report & (F.size("absent") > 0), "incomplete")
        .when(is_report & has_invalid_field, "bad_value")
    )
    return with_expensive_column(
        decode_json(messages, "payload", _MESSAGE_FIELDS), "reason", reason
    )


def is_in_any_area(areas: Sequence[Box]) -> Column:
    """Check whether a report's position is inside any of `areas`."""
    return reduce(
        or_, (area.contains(point_from_columns()) for area in areas), F.lit(False)
    )


def position_reports(
    messages: DataFrame, areas: Sequence[Box] = (HOME_AREA,)
) -> DataFrame:
    """Return the valid position reports inside any of `areas` as flattened rows.

    `produced_at` is each message's own arrival time. It is one of the report's two key columns, so a
    batch-level timestamp would make a vessel's reports look like duplicates.
    """
    return (
        decode_messages(messages)
        .filter(
            (F.col("message_type") == POSITION_REPORT)
            & F.col("reason").isNull()
            & is_in_any_area(areas)
        )
        .select(*REPORT_COLUMNS, F.col("received_at").alias("produced_at"))
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason. Messages of other types are not rejected."""
    return (
        decode_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select("received_at", "payload", "reason")
    )


def start_relay(
    feed: DataFrame,
    topic: str,
    quarantine: Table,
    checkpoint: str,
    areas: Sequence[Box] = (HOME_AREA,),
    trigger_interval: timedelta | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish reports from the `feed` stream to `topic` and quarantine invalid messages.

    Runs two separate streaming queries so that quarantine problems never block publishing.
    """
    records = position_reports(feed, areas).select(record_payload())
    return (
        start_publishing(records, topic, f"{checkpoint}/records", trigger_interval),
        start_batches(
            get_rejected_messages(feed),
            quarantine.append,
            [quarantine],
            f"{checkpoint}/rejects",
            trigger_interval,
        ),
    )
