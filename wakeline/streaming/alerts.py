"""Real-time alerts for vessels in protected areas, status changes and close approaches."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.analytics.encounters import ENCOUNTER_WINDOW, find_encounters
from wakeline.functions.clock import HOUR, floor_to, timestamp_lit
from wakeline.functions.codes import UNDER_WAY_KN, null_if_unavailable
from wakeline.functions.geo import has_position
from wakeline.ingest.topic import decode_records, get_valid_rows
from wakeline.operators.areas import index_polygons, join_containing_polygons
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequence import with_previous, with_running_aggregate
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import DISTRESS_STATUSES, REPORT_KEY
from wakeline.sources.scratch import cached, materialize
from wakeline.sources.streams import start_batches
from wakeline.sources.table import PIECES_PER_DAY, Layout, Marks, Table
from wakeline.streaming.recent import start_stream_with_lookback

APPROACH_DISTANCE_M = 300
APPROACH_MAX_DELAY = timedelta(minutes=10)

ZONE_ALERTS = Layout(
    "zone_alerts",
    "zone_id bigint, user_id string, hour timestamp, alerted_at timestamp",
    ("zone_id", "user_id", "hour"),
    "hour",
)
STATUS_CHANGES = Layout(
    "status_changes",
    "user_id string, changed_at timestamp, old_status smallint, new_status smallint, distress boolean",
    ("user_id", "changed_at"),
    "changed_at",
)
CLOSE_APPROACHES = Layout(
    "close_approaches",
    "user_a string, user_b string, produced_a timestamp, produced_b timestamp, distance_m double",
    ("user_a", "user_b", "produced_a", "produced_b"),
    "produced_a",
)

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
_LAST_ACCEPTED_STATE = Layout(
    "state/status_changes",
    "user_id string, produced_at timestamp, status smallint",
    ("user_id",),
)
_POSITIONS_STATE = Layout(
    "state/close_approaches",
    "user_id string, produced_at timestamp, latitude double, longitude double",
    REPORT_KEY,
)


def start_zone_alerts(
    records_df: DataFrame,
    zones_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one alert per protected zone, vessel and hour in `zone_alerts`, from a stream of topic records."""
    alerts_table = warehouse.table(ZONE_ALERTS)
    zone_index = index_polygons(
        zones_df.filter(F.col("zone_kind") == "protected"), "zone_id"
    )
    zone_index = replace(zone_index, cells=materialize(zone_index.cells))

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        in_zone_df = join_containing_polygons(batch_df, zone_index)
        alerts_df = in_zone_df.select(
            "zone_id",
            "user_id",
            floor_to("produced_at", HOUR).alias("hour"),
            F.col("consumed_at").alias("alerted_at"),
        )
        _upsert_min(alerts_table, alerts_df, "alerted_at", marks)

    positions_df = (
        get_valid_rows(decode_records(records_df))
        .filter(has_position())
        .select(*_POSITIONS_STATE.columns, "consumed_at")
    )
    return start_batches(positions_df, process_batch, [alerts_table], checkpoint, every)


def start_status_changes(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append an event to `status_changes` whenever a vessel's status differs from that of its last accepted row.

    A row is accepted only if it is newer than every row already received from its vessel, so late data and corrections
    never retract an event. `raw` must arrive in `consumed_at` order. Each micro-batch shuffles and writes state only
    for the vessels it contains; superseded state is removed periodically.
    """
    events_table = warehouse.table(STATUS_CHANGES)
    state_table = warehouse.table(_LAST_ACCEPTED_STATE)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(batch_df) as batch_df:
            vessels_df = batch_df.select("user_id").distinct()
            state_df = lookup_join(
                state_table.read(),
                vessels_df,
                ["user_id"],
                "left_semi",
                spread_by=["produced_at"],
            )
            # Treat the state row as if it had arrived before every row in the batch.
            state_df = _last_accepted(state_df).withColumn(
                "consumed_at", timestamp_lit(_MIN_TIMESTAMP)
            )
            write_events_and_state(batch_df.unionByName(state_df), marks)
        if state_table.writes() > PIECES_PER_DAY // 2:
            state_table.replace(_last_accepted(state_table.read()))

    def write_events_and_state(df: DataFrame, marks: Marks) -> None:
        deduplicated_df = (
            df.groupBy("produced_at", "user_id")
            .agg(F.min(F.struct("consumed_at", "status")).alias("first"))
            .select(*REPORT_KEY, "first.*")
        )
        with cached(deduplicated_df) as reports_df:
            events_table.append(_status_events(reports_df), marks)
            state_table.append(_last_accepted(reports_df), marks)

    statuses_df = raw.select(
        *REPORT_KEY, "consumed_at", F.col("navigational_status").alias("status")
    )
    return start_batches(
        statuses_df, process_batch, [events_table, state_table], checkpoint, every
    )


def _last_accepted(df: DataFrame) -> DataFrame:
    latest_aggs = (
        F.max("produced_at").alias("produced_at"),
        F.max_by("status", "produced_at").alias("status"),
    )
    return df.groupBy("user_id").agg(*latest_aggs)


def _status_events(reports_df: DataFrame) -> DataFrame:
    """Detect status changes per vessel, ignoring any report that arrived after one with a later event time."""
    arrival_time = F.col("consumed_at")
    min_arrival_df = with_running_aggregate(
        reports_df,
        ["user_id"],
        "produced_at",
        "first_from_here",
        F.min,
        arrival_time,
        backwards=True,
    )
    accepted_df = min_arrival_df.filter(
        arrival_time == F.col("first_from_here")
    ).select(*REPORT_KEY, "status")
    return (
        with_previous(accepted_df, ["user_id"], "produced_at", ["status"])
        .filter(F.col("status") != F.col("previous_status"))
        .select(
            "user_id",
            F.col("produced_at").alias("changed_at"),
            F.col("previous_status").alias("old_status"),
            F.col("status").alias("new_status"),
            F.col("status").isin(*DISTRESS_STATUSES).alias("distress"),
        )
    )


def start_close_approaches(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one alert in `close_approaches` per pair of moving-vessel reports that are close in space and time."""
    alerts_table = warehouse.table(CLOSE_APPROACHES)

    def process_batch(positions_df: DataFrame, marks: Marks) -> None:
        pairs_df = find_encounters(positions_df, APPROACH_DISTANCE_M).filter(
            F.col("a_is_new") | F.col("b_is_new")
        )
        report_keys = [
            F.struct(*(F.col(prefix + name).alias(name) for name in REPORT_KEY))
            for prefix in ("a_", "b_")
        ]
        key_a = F.least(*report_keys)
        key_b = F.greatest(*report_keys)
        alerts_df = pairs_df.select(
            key_a.user_id,
            key_b.user_id,
            key_a.produced_at,
            key_b.produced_at,
            "distance_m",
        )
        _upsert_min(
            alerts_table, alerts_df.toDF(*CLOSE_APPROACHES.columns), "distance_m", marks
        )

    return start_stream_with_lookback(
        raw.filter(
            has_position() & (null_if_unavailable("sog") >= UNDER_WAY_KN)
        ).select(*_POSITIONS_STATE.columns, "consumed_at"),
        process_batch,
        [alerts_table],
        recent=warehouse.table(_POSITIONS_STATE),
        max_delay=APPROACH_MAX_DELAY,
        reach=ENCOUNTER_WINDOW,
        checkpoint=checkpoint,
        every=every,
    )


def _upsert_min(
    table: Table, updates_df: DataFrame, value_col: str, marks: Marks
) -> None:
    """Upsert `updates_df` into `table`, keeping the minimum `value_col` for each key."""

    def merge_min(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(*table.layout.key)
            .agg(F.min(value_col).alias(value_col))
        )

    table.merge(updates_df, merge_min, marks)
