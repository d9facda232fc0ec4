"""Subscription filtering and deduplication of stored reports, which the feed can't do upstream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.areas import filter_by_boxes
from wakeline.operators.sequence import runs
from wakeline.schemas import REPORT_COLUMNS


def filter_by_subscriptions(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each row inside any subscription box once, with its lowest `box_id` and match count (`boxes`)."""
    return filter_by_boxes(df, boxes).select(
        *df.columns,
        F.array_min("box_ids").alias("box_id"),
        F.size("box_ids").cast("bigint").alias("boxes")
    )


def deduplicate_reports(
    reports: DataFrame, max_gap: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Deduplicate reports that the feed sent more than once, e.g. when two stations received them.

    Duplicates match on every field but the timestamp, so their keys differ. Each run of duplicates with
    gaps of at most `max_gap` is collapsed to its earliest report, with the number removed in `repeats`.
    """
    # Duplicates are identified by the fields themselves. The hash leads the key only because it sorts much faster.
    hashed = reports.withColumn("content", F.xxhash64(*REPORT_COLUMNS))
    duplicate_runs = runs(hashed, ["content", *REPORT_COLUMNS], "produced_at", max_gap)
    return duplicate_runs.select(
        F.col("started_at").alias("produced_at"),
        *REPORT_COLUMNS,
        (F.col("rows") - 1).alias("repeats")
    )
