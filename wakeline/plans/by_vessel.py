"""A bucketed copy of the staged reports, for querying each vessel's full history without a shuffle.

The bucket key is `lane`. Normally this is the vessel id, so one task reads all of a vessel's rows. A skewed id that
would fill a bucket by itself, such as the factory default shared by many transponders, is salted by hour instead.
Grouping by `lane` and `user_id` needs no shuffle, and only the few partial results of skewed ids have to be merged.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    HOUR,
    floor_to,
    hour_start,
    timestamp_lit,
    seconds_between,
    slot_no,
    utc_day,
    is_within_interval,
)
from wakeline.functions.geo import Point, distance_m, has_position
from wakeline.plans.activity import activity_measures
from wakeline.plans.warehouse import STAGING, Warehouse
from wakeline.sources.inputs import estimate_input_bytes
from wakeline.sources.table import Layout, Table

NAME = "vessel_history"
FEWEST_BUCKETS = 16
MOST_BUCKETS = 16_384
BYTES_PER_BUCKET = 4 * 1024**3

_COPIED, _CROWDED = "staging version", "crowded "


def update_history(warehouse: Warehouse, buckets: int | None = None) -> Table:
    """Sync `vessel_history` with the staging table, rewriting only the days that have changed or expired there.

    The number of `buckets` is fixed on the first call and by default is derived from the staging table's size.
    """
    staging = warehouse.staging
    layout = warehouse.declared(NAME) or _build_layout(
        buckets or _choose_bucket_count(staging)
    )
    warehouse.declare(layout)
    history = warehouse.table(layout)
    version = staging.version().number
    if changed_days := staging.days_changed_since(history.mark(_COPIED)):
        reports = staging.read_days(changed_days)
        skewed_ids = sorted(
            {*get_skewed_ids(history), *_detect_skewed_ids(reports, layout.buckets)}
        )
        salted_key = F.concat_ws("/", "user_id", slot_no("produced_at", HOUR))
        bucket_key = F.when(F.col("user_id").isin(skewed_ids), salted_key).otherwise(
            F.col("user_id")
        )
        marks = {_COPIED: version} | {_CROWDED + user_id: 1 for user_id in skewed_ids}
        history.rewrite(
            changed_days, lambda _: reports.withColumn("lane", bucket_key), marks
        )
    return history


def get_skewed_ids(history: Table) -> list[str]:
    """Return the ids whose bucket key is salted. Once flagged as skewed, an id stays flagged."""
    return [
        name.removeprefix(_CROWDED)
        for name in history.version().marks
        if name.startswith(_CROWDED)
    ]


def aggregate_per_vessel(
    history: DataFrame,
    crowded: list[str],
    partial_agg: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the published history to one row per vessel.

    `partial_agg` groups reports by `lane` and `user_id`, which is the final result for non-skewed vessels. `merge`
    combines the partial results of each skewed id in `crowded` into one row.
    """
    is_skewed = F.col("user_id").isin(crowded)
    non_skewed = partial_agg(history.filter(~is_skewed)).drop("lane")
    return (
        non_skewed.unionByName(merge(partial_agg(history.filter(is_skewed))))
        if crowded
        else non_skewed
    )


def vessel_hours(history: DataFrame, as_of: datetime) -> DataFrame:
    """Compute hourly activity over the full history. No hour spans bucket keys, so even skewed ids need no shuffle."""
    hourly = history.groupBy(
        "lane", "user_id", floor_to("produced_at", HOUR).alias("hour")
    ).agg(*activity_measures())
    return hourly.drop("lane").withColumn(
        "is_complete", F.col("hour") < timestamp_lit(hour_start(as_of))
    )


def logbooks(history: DataFrame, crowded: list[str]) -> DataFrame:
    """Summarize each vessel's report count, active hours, peak hourly count, first and last seen times, and speeds."""
    agg_funcs = {
        "reports": F.sum,
        "active_hours": F.sum,
        "busiest_hour_reports": F.max,
        "first_seen_at": F.min,
        "last_seen_at": F.max,
        "max_speed": F.max,
        "speed_sum": F.sum,
        "speeds": F.sum,
    }

    def merge_partials(partials: DataFrame, *keys: str) -> DataFrame:
        return partials.groupBy(*keys, "user_id").agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def compute_partials(reports: DataFrame) -> DataFrame:
        hourly = reports.groupBy("lane", "user_id", slot_no("produced_at", HOUR)).agg(
            F.count("*").alias("reports"),
            F.min("produced_at").alias("first_seen_at"),
            F.max("produced_at").alias("last_seen_at"),
            F.max("sog").alias("max_speed"),
            F.sum("sog").alias("speed_sum"),
            F.count("sog").alias("speeds"),
        )
        return merge_partials(
            hourly.withColumns(
                {"active_hours": F.lit(1), "busiest_hour_reports": F.col("reports")}
            ),
            "lane",
        )

    vessels = aggregate_per_vessel(history, crowded, compute_partials, merge_partials)
    return vessels.withColumn("avg_speed", F.try_divide("speed_sum", "speeds")).drop(
        "speed_sum", "speeds"
    )


def odometers(
    history: DataFrame, crowded: list[str], max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute each vessel's daily position fix count, tracked time, distance and cumulative distance (`odometer_m`).

    A segment between consecutive fixes is attributed to its start day. One over `max_gap` counts only in `silences`.

    No hour spans bucket keys, so segments within an hour need no shuffle. The segment leaving an hour needs only the
    first fix of the vessel's next hour, so a skewed id shuffles one row per hour rather than individual fixes.
    """
    metric_cols = ("fixes", "tracked_seconds", "distance_m", "silences")

    def measure_segment(start: Column, end: Column) -> dict[str, Column]:
        times = start["produced_at"], end["produced_at"]
        metres = distance_m(
            *(Point(fix["latitude"], fix["longitude"]) for fix in (start, end))
        )
        return {
            "tracked_seconds": F.when(
                is_within_interval(*times, max_gap), seconds_between(*times)
            ).otherwise(0),
            "distance_m": F.when(is_within_interval(*times, max_gap), metres).otherwise(
                0
            ),
            "silences": F.when(~is_within_interval(*times, max_gap), 1).otherwise(0),
        }

    def aggregate_daily(reports: DataFrame, *keys: str) -> DataFrame:
        fix = F.struct("produced_at", "latitude", "longitude")
        hour = floor_to("produced_at", HOUR)
        fixes = reports.filter(has_position()).select(
            "lane", "user_id", hour.alias("hour"), fix.alias("fix")
        )
        hour_window = Window.partitionBy("lane", "user_id", "hour").orderBy(
            "fix.produced_at"
        )
        hourly = (
            fixes.withColumn("next", F.lead("fix").over(hour_window))
            .groupBy("lane", "user_id", "hour")
            .agg(
                F.min("fix").alias("first"),
                F.max("fix").alias("last"),
                F.count("*").alias("fixes"),
                *(
                    F.sum(value).alias(name)
                    for name, value in measure_segment(
                        F.col("fix"), F.col("next")
                    ).items()
                ),
            )
        )
        with_next_fix = hourly.withColumn(
            "next", F.lead("first").over(Window.partitionBy(*keys).orderBy("hour"))
        )
        boundary_metrics = measure_segment(F.col("last"), F.col("next"))
        daily = with_next_fix.groupBy(*keys, utc_day("hour").alias("day")).agg(
            *(
                F.sum(F.col(name) + boundary_metrics.get(name, 0)).alias(name)
                for name in metric_cols
            )
        )
        cumulative_distance = F.sum("distance_m").over(
            Window.partitionBy(*keys).orderBy("day")
        )
        return daily.select(
            "user_id", "day", *metric_cols, cumulative_distance.alias("odometer_m")
        )

    is_skewed = F.col("user_id").isin(crowded)
    non_skewed = aggregate_daily(history.filter(~is_skewed), "lane", "user_id")
    return (
        non_skewed.union(aggregate_daily(history.filter(is_skewed), "user_id"))
        if crowded
        else non_skewed
    )


def vessel_reports(
    history: DataFrame, crowded: list[str], user_id: str, first_day: date | None = None
) -> DataFrame:
    """Return one vessel's reports. For a non-skewed id, bucket pruning limits the scan to one bucket per day."""
    df = (history.filter(F.col("day") >= first_day) if first_day else history).filter(
        F.col("user_id") == user_id
    )
    return (df if user_id in crowded else df.filter(F.col("lane") == user_id)).select(
        STAGING.columns
    )


def _build_layout(buckets: int) -> Layout:
    return Layout(
        NAME,
        f"{STAGING.schema}, lane string",
        STAGING.key,
        STAGING.time,
        buckets=buckets,
        bucket_by="lane",
    )


def _choose_bucket_count(staging: Table) -> int:
    return min(
        max(estimate_input_bytes(staging.read()) // BYTES_PER_BUCKET, FEWEST_BUCKETS),
        MOST_BUCKETS,
    )


def _detect_skewed_ids(reports: DataFrame, buckets: int) -> list[str]:
    """Collect the ids with more rows than the average bucket. There are always fewer than `buckets` such ids."""
    row_counts = reports.groupBy("user_id").count()
    return [
        user_id
        for user_id, _ in row_counts.filter(
            F.col("count") * buckets > reports.count()
        ).collect()
    ]
