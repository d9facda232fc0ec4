"""Streaming coverage metrics: vessel counts per grid cell over a one-hour sliding window, and per-vessel sessions."""

from datetime import UTC, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import HOUR, floor_to, timestamp_lit, is_within_interval
from wakeline.functions.geo import grid_cell, has_position
from wakeline.operators.periods import get_min_timestamp
from wakeline.operators.sequence import runs
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import REPORT_KEY
from wakeline.sources.table import Layout, Marks
from wakeline.streaming.recent import start_stream_with_lookback

MAX_DELAY = HOUR
TRAFFIC_WINDOW = HOUR
TRAFFIC_SLIDE = timedelta(minutes=15)
SESSION_GAP = timedelta(minutes=30)

SLIDING_TRAFFIC = Layout(
    "sliding_traffic",
    "window_start timestamp, cell_y int, cell_x int, vessels bigint, reports bigint",
    ("window_start", "cell_y", "cell_x"),
    "window_start",
)

# Sessions are partitioned by end time, so those that can still be extended are in the latest partitions.
SESSIONS = Layout(
    "vessel_sessions",
    "user_id string, started_at timestamp, ended_at timestamp, reports bigint",
    ("user_id", "started_at"),
    "ended_at",
)

_TRAFFIC_STATE = Layout(
    "state/sliding_traffic",
    "user_id string, produced_at timestamp, cell_y int, cell_x int",
    REPORT_KEY,
)
_SESSION_STATE = Layout(
    "state/vessel_sessions", "user_id string, produced_at timestamp", REPORT_KEY
)


def start_sliding_traffic(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain exact vessel and report counts per one-degree cell and one-hour sliding window in `sliding_traffic`."""
    traffic_table = warehouse.table(SLIDING_TRAFFIC)
    return start_stream_with_lookback(
        raw.filter(has_position()).select(*REPORT_KEY, "consumed_at", *grid_cell(1)),
        lambda reports_df, marks: traffic_table.upsert(
            _changed_windows(reports_df), marks
        ),
        [traffic_table],
        recent=warehouse.table(_TRAFFIC_STATE),
        max_delay=MAX_DELAY,
        reach=TRAFFIC_WINDOW,
        checkpoint=checkpoint,
        every=every,
    )


def _changed_windows(reports_df: DataFrame) -> DataFrame:
    cell_cols = ("cell_y", "cell_x")
    agg_exprs = (F.sum("reports").alias("reports"), F.max("is_new").alias("is_new"))
    window = F.window(
        "slide",
        f"{TRAFFIC_WINDOW.total_seconds()} seconds",
        f"{TRAFFIC_SLIDE.total_seconds()} seconds",
    )
    return (
        reports_df.withColumn("reports", F.lit(1))
        # Pre-aggregate per slide interval before rows are expanded into the overlapping windows.
        .groupBy(
            floor_to("produced_at", TRAFFIC_SLIDE).alias("slide"), *cell_cols, "user_id"
        )
        .agg(*agg_exprs)
        .groupBy(window["start"].alias("window_start"), *cell_cols)
        .agg(F.count_distinct("user_id").alias("vessels"), *agg_exprs)
        .filter("is_new")
        .drop("is_new")
    )


def start_sessions(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each vessel's sessions, including open ones, in `vessel_sessions`. Late rows can extend or merge them."""
    sessions_table = warehouse.table(SESSIONS)

    def process_batch(reports_df: DataFrame, marks: Marks) -> None:
        new_reports_df = reports_df.filter("is_new")
        if min_produced_at := get_min_timestamp(new_reports_df, "produced_at"):
            new_sessions_df = runs(
                new_reports_df, ["user_id"], "produced_at", SESSION_GAP
            ).withColumnRenamed("rows", "reports")
            affected_days = [
                day
                for day in sessions_table.days()
                if day >= (min_produced_at - SESSION_GAP).astimezone(UTC).date()
            ]
            sessions_table.rewrite(
                affected_days,
                lambda existing_df: _merge_sessions(
                    existing_df.unionByName(new_sessions_df)
                ),
                marks,
            )

    return start_stream_with_lookback(
        raw.select(*REPORT_KEY, "consumed_at"),
        process_batch,
        [sessions_table],
        recent=warehouse.table(_SESSION_STATE),
        max_delay=MAX_DELAY,
        reach=timedelta(0),
        checkpoint=checkpoint,
        every=every,
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are within the session gap. The gap limits them to about 100 per vessel per day."""
    vessel_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~F.coalesce(
        is_within_interval(previous_max_end, "started_at", SESSION_GAP), F.lit(False)
    )
    return (
        sessions_df.withColumn(
            "opened_at", F.when(is_session_start, F.col("started_at"))
        )
        .withColumn("started_at", F.max("opened_at").over(vessel_window))
        .groupBy("user_id", "started_at")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("reports").alias("reports"))
    )


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all sessions. `went_silent` flags those that ended more than the session gap before the latest report."""
    sessions_table = warehouse.table(SESSIONS)
    high_water_mark = sessions_table.high_water_mark()
    went_silent = (
        F.col("ended_at") < timestamp_lit(high_water_mark - SESSION_GAP)
        if high_water_mark
        else F.lit(False)
    )
    return sessions_table.read().withColumn("went_silent", went_silent)
