"""Ingest health metrics: volume, lag, redeliveries and gaps."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    DAY,
    HOUR,
    floor_div,
    floor_to,
    seconds_between,
    slot_no,
    utc_day,
    is_within_interval,
)
from wakeline.operators.joins import lookup_join
from wakeline.operators.quantiles import cumulative_distribution, percentile
from wakeline.operators.sequence import with_previous
from wakeline.schemas import REPORT_COLUMNS, REPORT_KEY
from wakeline.sources.scratch import materialize

# Latency target: reports should be stored within one second.
LAG_GOAL_MS = 1000

_OFFSETS_PER_BLOCK = 2**20


def table_health(raw: DataFrame) -> DataFrame:
    """Return a single row with the row, report and vessel counts and the latest produced and consumed timestamps."""
    reports = raw.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("versions"), F.max("consumed_at").alias("consumed_at")
    )
    return reports.agg(
        F.coalesce(F.sum("versions"), F.lit(0)).alias("stored_rows"),
        F.count("*").alias("reports"),
        F.count_distinct("user_id").alias("vessels"),
        F.max("produced_at").alias("high_water_mark"),
        F.max("consumed_at").alias("last_consumed_at"),
    )


def hourly_lag(staged: DataFrame) -> DataFrame:
    """Return exact ingest lag statistics per clock hour, including how many reports missed the latency target."""
    lags = cumulative_distribution(
        staged.select(floor_to("produced_at", HOUR).alias("hour"), "lag_ms"),
        ["hour"],
        "lag_ms",
    )
    lag, count = F.col("lag_ms"), F.col("count")
    return lags.groupBy("hour").agg(
        F.sum(count).alias("reports"),
        F.sum(F.when(lag >= LAG_GOAL_MS, count).otherwise(0)).alias("slow_reports"),
        F.sum(F.when(lag < 0, count).otherwise(0)).alias("negative_reports"),
        F.min(lag).alias("min_ms"),
        *(
            percentile("lag_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 95, 99)
        ),
        F.max(lag).alias("max_ms"),
        (F.sum(lag.cast("double") * count) / F.sum(count)).alias("avg_ms"),
    )


def daily_redeliveries(raw: DataFrame) -> DataFrame:
    """Count the duplicated reports per day, and how many of them have conflicting versions.

    Counting versions needs only the key. Comparing them buffers two values per column, so only duplicates are compared.
    """
    day = utc_day("produced_at").alias("day")
    versions = F.col("versions")
    # The hash is only a null-safe join key for selecting rows to compare. Reports are still grouped by their full key.
    key_hash = F.xxhash64(*REPORT_KEY)
    version_counts = materialize(
        raw.groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("versions"))
        .groupBy(day, "versions", F.when(versions > 1, key_hash).alias("_key_hash"))
        .agg(F.count("*").alias("reports"))
    )
    duplicate_hashes = version_counts.filter(versions > 1).select("_key_hash")
    raw_with_hash = raw.withColumn("_key_hash", key_hash)
    duplicates = lookup_join(
        raw_with_hash,
        duplicate_hashes,
        ["_key_hash"],
        "left_semi",
        spread_by=["consumed_at"],
    )
    has_conflict = reduce(
        or_,
        (
            F.min(name) != F.max(name)
            for name in REPORT_COLUMNS
            if name not in REPORT_KEY
        ),
    )
    conflicts = (
        duplicates.groupBy(*REPORT_KEY)
        .agg(has_conflict.alias("conflicts"))
        .select(day, "conflicts")
    )
    return (
        version_counts.unionByName(conflicts, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.sum(versions * F.col("reports")).alias("stored_rows"),
            F.zeroifnull(F.sum("reports")).alias("reports"),
            F.zeroifnull(F.sum(F.when(versions > 1, F.col("reports")))).alias(
                "repeated_reports"
            ),
            F.count_if("conflicts").alias("conflicting_reports"),
            F.max("versions").alias("max_versions"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets within each topic partition."""
    offset = F.col("record_offset")
    previous_offset = F.col("previous_record_offset")
    received = records.select("topic_partition", offset).distinct()
    return (
        with_previous(
            received,
            ["topic_partition"],
            "record_offset",
            block=floor_div(offset, _OFFSETS_PER_BLOCK),
        )
        .filter(offset - 1 > previous_offset)
        .select(
            "topic_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - 1 - previous_offset).alias("missing_records"),
        )
    )


def find_outages(
    raw: DataFrame, gap_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return the periods longer than `gap_threshold` with no reports from any vessel.

    No such gap fits inside a time slot of that length, so only each slot's first and last timestamps are shuffled.
    """
    slot_bounds = raw.groupBy(slot_no("produced_at", gap_threshold)).agg(
        F.min("produced_at").alias("first_at"), F.max("produced_at").alias("last_at")
    )
    return (
        with_previous(
            slot_bounds, [], "first_at", ["last_at"], block=slot_no("first_at", DAY)
        )
        .filter(~is_within_interval("previous_last_at", "first_at", gap_threshold))
        .select(
            F.col("previous_last_at").alias("silent_from"),
            F.col("first_at").alias("silent_until"),
            seconds_between("previous_last_at", "first_at").alias("silent_seconds"),
        )
    )
