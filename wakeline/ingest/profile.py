"""Schema profiling for the raw feed, including message types and fields that are not ingested."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.ingest.feed import POSITION_REPORT
from wakeline.operators.decode import decode_json
from wakeline.operators.joins import lookup_join
from wakeline.operators.json_paths import json_shape, explode_key_paths
from wakeline.schemas import REPORT_FIELDS, Field
from wakeline.sources.scratch import materialize

_REPORT_TYPES = {
    f"Message.{POSITION_REPORT}.{field.feed_key}": (
        "boolean" if field.json_type == "boolean" else "number"
    )
    for field in REPORT_FIELDS
}


def profile_schema(messages: DataFrame) -> DataFrame:
    """Profile JSON object payloads, returning one row per `message_type`, `key_path` and `json_type`.

    `messages` is the number of messages containing that combination, out of `type_messages` of that message type.
    `first_at` and `last_at` are their earliest and latest arrival times. A missing or non-string message type is
    reported as ''. `is_report_field` flags the fields that are ingested.
    """
    decoded = decode_json(
        messages,
        "payload",
        {"MessageType": Field("message_type", "MessageType", "string", "string")},
    )
    message_shapes = decoded.filter("is_object").select(
        F.coalesce("message_type", F.lit("")).alias("message_type"),
        json_shape("payload").alias("shape"),
        F.lit(1).alias("messages"),
        *(F.col("received_at").alias(name) for name in ("first_at", "last_at")),
    )
    shape_stats = materialize(
        message_shapes.groupBy("message_type", "shape").agg(*_profile_aggregates())
    )
    # Count each message once per path, even if the path occurs in multiple array elements.
    paths = explode_key_paths(
        shape_stats.withColumn("shape_id", F.sha2("shape", 256)), "shape"
    ).distinct()
    field_stats = paths.groupBy("message_type", "key_path", "json_type").agg(
        *_profile_aggregates()
    )
    type_counts = shape_stats.groupBy("message_type").agg(
        F.sum("messages").alias("type_messages")
    )
    return lookup_join(
        field_stats, type_counts, ["message_type"], spread_by=["key_path"]
    ).select(
        *(
            "message_type",
            "key_path",
            "json_type",
            "messages",
            "type_messages",
            "first_at",
            "last_at",
        ),
        F.col("key_path").isin(*_REPORT_TYPES).alias("is_report_field"),
    )


def with_findings(profile: DataFrame) -> DataFrame:
    """Add a `finding` column flagging schema drift in position report fields, or null if there is none.

    Ingested fields may be flagged `mistyped` or `not_always_sent`. Any other field in the report is flagged `dropped`.
    """
    expected_types = F.create_map(
        *(F.lit(item) for pair in _REPORT_TYPES.items() for item in pair)
    )
    finding = (
        F.when(
            F.col("json_type") != F.try_element_at(expected_types, "key_path"),
            "mistyped",
        )
        .when(
            F.col("is_report_field"),
            F.when(F.col("messages") < F.col("type_messages"), "not_always_sent"),
        )
        .when(F.col("key_path").startswith(f"Message.{POSITION_REPORT}."), "dropped")
    )
    return profile.withColumn(
        "finding", F.when(F.col("message_type") == POSITION_REPORT, finding)
    )


def _profile_aggregates() -> list[Column]:
    return [
        F.sum("messages").alias("messages"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
