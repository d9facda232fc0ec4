"""Streaming jobs that update warehouse tables continuously, as an alternative to the periodic refresh."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import HOUR, MINUTE, is_within_interval
from wakeline.functions.codes import not_available_code, null_if_unavailable
from wakeline.ingest.topic import decode_for_caching, get_valid_rows, get_rejected_rows
from wakeline.operators.versions import deduplicate_by_key
from wakeline.plans.activity import activity_measures, recompute_hours
from wakeline.plans.last_position import STATE_COLUMNS
from wakeline.plans.staging import VERSION_ORDER, merge_versions
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import NOT_AVAILABLE
from wakeline.sources.scratch import cached
from wakeline.sources.streams import start_batches
from wakeline.sources.table import Layout, Marks

LIVE_POSITIONS = Layout(
    "live_positions",
    "user_id string, latitude double, longitude double, sog float, cog float, navigational_status smallint, "
    "true_heading int, last_seen_at timestamp, rows_received bigint",
    ("user_id",),
)
CLOSED_HOURS = Layout(
    "closed_hours",
    "user_id string, hour timestamp, messages_count bigint, avg_speed double, min_speed float, max_speed float",
    ("user_id", "hour"),
    "hour",
)

_READING_COLUMNS = [name for name in STATE_COLUMNS if name in NOT_AVAILABLE]


def start_staging(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert a stream of topic records into the staging table regardless of lateness, and quarantine invalid ones."""
    staging = warehouse.staging
    quarantine = warehouse.topic_quarantine

    def write_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(batch_df) as decoded_df:
            merge_versions(get_valid_rows(decoded_df), staging, marks)
            quarantine.append_batch(get_rejected_rows(decoded_df), marks)

    return start_batches(
        decode_for_caching(records),
        write_batch,
        [staging, quarantine],
        checkpoint,
        every,
    )


def start_activity(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Update the staging and hourly activity tables from a stream of raw rows.

    A correction can retract a minimum or maximum, which a running aggregate cannot handle. Each micro-batch is
    therefore merged into staging, and the affected hours are recomputed from that table.
    """
    staging = warehouse.staging
    activity = warehouse.activity

    def write_batch(batch_df: DataFrame, marks: Marks) -> None:
        with cached(batch_df) as cached_df:
            merge_versions(cached_df, staging, marks)
            recompute_hours(cached_df, staging, activity, clock(), marks)

    return start_batches(raw, write_batch, [staging, activity], checkpoint, every)


def aggregate_closed_hours(
    raw: DataFrame, max_delay: timedelta = HOUR, max_lead: timedelta = 5 * MINUTE
) -> DataFrame:
    """Aggregate hourly activity as an append-only stream, emitting each hour once after the watermark passes it.

    Only rows consumed between `max_lead` before and `max_delay` after `produced_at` are included, deduplicated to
    their latest version. Filtering first prevents a producer whose clock runs ahead from advancing the watermark,
    so the result is independent of micro-batch boundaries as long as `raw` arrives in `consumed_at` order.
    """
    is_on_time = is_within_interval(
        "produced_at", "consumed_at", max_delay
    ) & is_within_interval("consumed_at", "produced_at", max_lead)
    tie_breakers = VERSION_ORDER[: VERSION_ORDER.index("sog") + 1]
    latest_reports_df = (
        raw.filter(is_on_time)
        .withWatermark(
            "produced_at", f"{(max_delay + max_lead).total_seconds()} seconds"
        )
        .groupBy(
            F.window("produced_at", "1 hour"), "user_id", F.unix_micros("produced_at")
        )
        .agg(F.max(F.struct(*tie_breakers))["sog"].alias("sog"))
    )
    hourly_df = (
        latest_reports_df.withColumn("sog", null_if_unavailable("sog"))
        .groupBy("window", "user_id")
        .agg(*activity_measures())
    )
    return hourly_df.withColumn("hour", F.col("window.start")).select(
        CLOSED_HOURS.columns
    )


def start_closed_hours(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each vessel's finalized hours to `closed_hours`. Unlike `start_activity`, this never rewrites a row."""
    table = warehouse.table(CLOSED_HOURS)
    return start_batches(
        aggregate_closed_hours(raw), table.append_batch, [table], checkpoint, every
    )


def compute_live_positions(raw: DataFrame) -> DataFrame:
    """Return each vessel's latest known values from streaming or batch input, including superseded row versions.

    The state holds a few rows per vessel. `max` is order-independent, so late data never overwrites a newer position.
    """
    return extract_positions(aggregate_vessel_state(raw))


def aggregate_vessel_state(raw: DataFrame) -> DataFrame:
    """Aggregate per-vessel state: the latest row, the latest row where each reading is available, and a row count."""
    row_struct = F.struct("produced_at", *VERSION_ORDER)
    return raw.groupBy("user_id").agg(
        F.max(row_struct).alias("any"),
        *(
            F.max(F.when(F.col(name) != not_available_code(name), row_struct)).alias(
                f"with_{name}"
            )
            for name in _READING_COLUMNS
        ),
        F.count("*").alias("rows_received"),
    )


def extract_positions(state_df: DataFrame) -> DataFrame:
    """Extract live positions from the output of `aggregate_vessel_state`."""
    return state_df.select(
        "user_id",
        *(
            f"with_{name}.{name}" if name in _READING_COLUMNS else f"any.{name}"
            for name in STATE_COLUMNS
        ),
        F.col("any.produced_at").alias("last_seen_at"),
        "rows_received",
    )


def start_positions(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update the `live_positions` table from a stream of raw rows."""
    table = warehouse.table(LIVE_POSITIONS)

    def write_batch(batch_df: DataFrame, marks: Marks) -> None:
        # `rows_received` only increases, so it identifies a vessel's latest row. This reads the stateful batch only once.
        table.merge(
            batch_df,
            lambda existing_df, updates_df: deduplicate_by_key(
                existing_df.unionByName(updates_df), ["user_id"], ["rows_received"]
            ),
            marks,
        )

    return start_batches(
        compute_live_positions(raw),
        write_batch,
        [table],
        checkpoint,
        every,
        output_mode="update",
    )
