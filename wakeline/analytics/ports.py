"""Port call detection and derived metrics: congestion, flows, throughput, anchorage waits and PageRank."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.fleet import with_vessel_type
from wakeline.analytics.tracks import MAX_GAP, VESSEL_KEY, continues_track
from wakeline.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    micros_between,
    seconds_between,
    add_interval,
    slot_no,
    slot_start,
    to_micros,
    is_within_interval,
    yyyymm,
)
from wakeline.operators.areas import with_nearest_disc
from wakeline.operators.graph import page_rank
from wakeline.operators.joins import explode_time_slots
from wakeline.operators.quantiles import cumulative_distribution, percentile
from wakeline.operators.sequence import runs, with_next
from wakeline.schemas import AT_ANCHOR, MOORED
from wakeline.sources.scratch import materialize

MIN_CALL_DURATION = timedelta(minutes=10)


def _previous_call_value(col_name: str) -> Column:
    """Lag a column per vessel. Calls last 10+ minutes and never overlap (at most 144 a day), so a plain window is safe."""
    return F.lag(col_name).over(Window.partitionBy("user_id").orderBy("arrived_at"))


def with_port(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the `port_id` of the nearest port whose radius contains each fix, or null if there is none."""
    return with_nearest_disc(fixes, ports, "port_id")


def detect_port_calls(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return vessel stays of at least ten minutes at one port, adding `moored` if the fixes have a status column."""
    aggregations = {}
    if "navigational_status" in fixes.columns:
        aggregations["moored"] = (F.max, F.col("navigational_status") == MOORED)
    return (
        runs(
            with_port(fixes, ports),
            VESSEL_KEY,
            "produced_at",
            MAX_GAP,
            same=["port_id"],
            totals=aggregations,
        )
        .filter(
            F.col("port_id").isNotNull()
            & (micros_between("started_at", "ended_at") >= to_micros(MIN_CALL_DURATION))
        )
        .withColumnsRenamed(
            {"started_at": "arrived_at", "ended_at": "departed_at", "rows": "fixes"}
        )
    )


def voyages(port_calls: DataFrame, max_duration: timedelta | None = None) -> DataFrame:
    """Return one voyage, from departure to arrival, for each pair of consecutive calls at different ports."""
    all_voyages = port_calls.select(
        "user_id",
        _previous_call_value("port_id").alias("from_port_id"),
        F.col("port_id").alias("to_port_id"),
        _previous_call_value("departed_at").alias("left_at"),
        "arrived_at",
    ).filter(F.col("from_port_id") != F.col("to_port_id"))
    return (
        all_voyages.filter(is_within_interval("left_at", "arrived_at", max_duration))
        if max_duration
        else all_voyages
    )


def compute_congestion(port_calls: DataFrame) -> DataFrame:
    """Compute arrivals, distinct vessels, peak concurrent vessels and occupied berth time per port and hour."""
    group_keys = ["port_id", "hour"]
    hour_end = add_interval("hour", HOUR)
    call_hours = explode_time_slots(
        materialize(port_calls), "arrived_at", "departed_at"
    ).withColumn("hour", slot_start("slot", HOUR))
    overlap_start = F.greatest("arrived_at", "hour")
    usage = call_hours.groupBy(*group_keys).agg(
        F.count_if(F.col("arrived_at") >= F.col("hour")).alias("arrivals"),
        F.count_distinct("user_id").alias("vessels"),
        (
            F.sum(micros_between(overlap_start, F.least("departed_at", hour_end))) / 1e6
        ).alias("occupied_seconds"),
    )
    # The departure time is inclusive, so decrement the count one microsecond later.
    occupancy_deltas = F.array(
        F.struct(overlap_start.alias("at"), F.lit(1).alias("change")),
        F.struct(
            F.least(add_interval("departed_at", MICROSECOND), hour_end).alias("at"),
            F.lit(-1).alias("change"),
        ),
    )
    peaks = (
        call_hours.select(*group_keys, F.inline(occupancy_deltas))
        .groupBy(*group_keys, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "present",
            F.sum("change").over(Window.partitionBy(*group_keys).orderBy("at")),
        )
        .groupBy(*group_keys)
        .agg(F.max("present").alias("peak_vessels"))
    )
    return usage.join(peaks, group_keys).select(
        *group_keys, "arrivals", "vessels", "peak_vessels", "occupied_seconds"
    )


def compute_port_flows(
    port_calls: DataFrame, max_duration: timedelta = DAY
) -> DataFrame:
    """Compute voyage count, distinct vessels and median duration for each origin-destination pair."""
    route_keys = ["from_port_id", "to_port_id"]
    durations = materialize(
        voyages(port_calls, max_duration).withColumn(
            "seconds", seconds_between("left_at", "arrived_at")
        )
    )
    counts = durations.groupBy(*route_keys).agg(
        F.count("*").alias("voyages"), F.count_distinct("user_id").alias("vessels")
    )
    medians = (
        cumulative_distribution(durations, route_keys, "seconds")
        .groupBy(*route_keys)
        .agg(percentile("seconds", 50).alias("median_seconds"))
    )
    return counts.join(medians, route_keys)


def compute_throughput(port_calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute call count and mean dwell time per port, vessel type and month, with the previous month's count."""
    monthly_stats = (
        with_vessel_type(port_calls, registry, spread_by="arrived_at")
        .groupBy("port_id", "vessel_type", yyyymm("arrived_at").alias("yyyymm"))
        .agg(
            F.count("*").alias("calls"),
            (F.avg(seconds_between("arrived_at", "departed_at")) / 60).alias(
                "avg_dwell_minutes"
            ),
        )
    )
    month_index = F.floor(F.col("yyyymm") / 100) * 12 + F.col("yyyymm") % 100
    previous_month_window = (
        Window.partitionBy("port_id", "vessel_type")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    return monthly_stats.withColumn(
        "previous_calls",
        F.coalesce(F.sum("calls").over(previous_month_window), F.lit(0)),
    )


def compute_anchorage_waits(
    fixes: DataFrame, port_calls: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Compute the time spent at anchor before each port call, within `lookback` and after the previous call."""
    call_keys = ["user_id", "arrived_at", "port_id"]
    approach_start = F.greatest(
        add_interval("arrived_at", -lookback),
        add_interval(_previous_call_value("departed_at"), MICROSECOND),
    )
    approaches = explode_time_slots(
        port_calls.select(*call_keys, approach_start.alias("since")),
        "since",
        "arrived_at",
    )
    anchored_fixes = (
        with_next(
            fixes.select("user_id", "produced_at", "navigational_status"),
            VESSEL_KEY,
            "produced_at",
        )
        .filter((F.col("navigational_status") == AT_ANCHOR) & continues_track())
        .select(
            "user_id",
            "produced_at",
            "next_produced_at",
            slot_no("produced_at", HOUR).alias("slot"),
        )
    )
    is_on_approach = (F.col("produced_at") >= F.col("since")) & (
        F.col("produced_at") < F.col("arrived_at")
    )
    wait_micros = F.when(
        is_on_approach, micros_between("produced_at", "next_produced_at")
    ).otherwise(0)
    return (
        approaches.join(anchored_fixes, ["user_id", "slot"], "left")
        .groupBy(*call_keys)
        .agg((F.sum(wait_micros) / 1e6).alias("wait_seconds"))
    )


def compute_port_pagerank(
    port_calls: DataFrame, ports: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each port's PageRank in the voyage graph. The scores sum to one."""
    edges = (
        voyages(port_calls)
        .groupBy(
            F.col("from_port_id").alias("source"), F.col("to_port_id").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(
        ports.select(F.col("port_id").alias("node")), edges, iterations, damping
    ).toDF("port_id", "score")
