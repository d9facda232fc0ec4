"""Window functions for skewed keys with too many rows for one task, such as a shared vessel id.

A standard window puts all rows of a key into one task. These operators split each key's rows into
*blocks*, by default one per clock hour, and apply the window per block. A second window, over one or two
rows per block, propagates values across block boundaries. Results match those of the standard window.

`order` must be unique within a key, and `block` must be non-decreasing in `order`. Operators that
are passed the same hour-number column by name as their `block` share one shuffle. On large
inputs, rows are counted per key and hour, and skewed hours are split further.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    HOUR,
    add_interval,
    slot_no,
    to_micros,
    is_within_interval,
)
from wakeline.operators.joins import lookup_join, drop_null_keys
from wakeline.sources.inputs import estimate_input_bytes
from wakeline.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]
Block = Column | str | None

# Target rows per block when splitting a key's hour, and the minimum input size that justifies checking for skew.
BLOCK_ROWS = 2_000_000
MEASURE_FROM_BYTES = 1024**3

_MAX_PARTS = 1 << 24
_SECOND = timedelta(seconds=1)
_COMBINERS = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] = (),
    block: Block = None,
) -> DataFrame:
    """Add a `previous_<name>` lag column for `order` and each of `columns`; null on each key's first row."""
    return _with_adjacent_row(rows, keys, order, columns, block, "previous_", step=-1)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] = (),
    block: Block = None,
) -> DataFrame:
    """Add a `next_<name>` lead column for `order` and each of `columns`; null on each key's last row."""
    return _with_adjacent_row(rows, keys, order, columns, block, "next_", step=1)


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    block: Block,
    prefix: str,
    step: int,
) -> DataFrame:
    """Compute lead or lag across blocks by temporarily copying each block's boundary row into the adjacent block."""
    value_cols = (order, *columns)
    blocks = _add_block_column(rows, keys, order, block)
    boundary_agg = F.min_by if step > 0 else F.max_by
    boundary_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(*(boundary_agg(name, order).alias(name) for name in value_cols))
        .withColumn(
            "_host",
            F.lag("_block", step).over(Window.partitionBy(*keys).orderBy("_block")),
        )
        .filter(F.col("_host").isNotNull())
        .select(
            *keys,
            *value_cols,
            F.col("_host").alias("_block"),
            F.lit(True).alias("_is_guest"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    result = (
        blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {
                prefix + name: F.lead(name, step).over(block_window)
                for name in value_cols
            }
        )
        .filter(F.col("_is_guest").isNull())
    )
    return _restore_block_column(result.drop("_is_guest"), block)


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str,
    agg_func: Aggregate,
    value: Column,
    *,
    backwards: bool = False,
    block: Block = None,
    overall: str | None = None,
) -> DataFrame:
    """Add column `name` with the running `F.sum`, `F.min` or `F.max` of `value` per key, including the current row.

    If `backwards` is set, accumulate in descending order. `overall` names an optional extra
    column for the same aggregate over all rows of the key. Keys must not be null.
    """
    direction = F.desc if backwards else F.asc
    blocks = drop_null_keys(
        _add_block_column(rows, keys, order, block), [*keys, "_block"]
    ).withColumn(name, value)
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(direction("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = (
        blocks.groupBy(*keys, "_block")
        .agg(agg_func(name).alias("_own"))
        .withColumn("_carried", agg_func("_own").over(preceding_window))
        .withColumns({overall: agg_func("_own").over(key_window)} if overall else {})
        .drop("_own")
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(direction(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = (
        blocks.withColumn(name, agg_func(name).over(running_window))
        .join(prefix_aggregates, [*keys, "_block"])
        .withColumn(name, _COMBINERS[agg_func](F.col(name), F.col("_carried")))
    )
    return _restore_block_column(result.drop("_carried"), block)


def asof_join_forward(
    rows: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    time: str,
    target_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to its key's earliest target at or after `time`, within `tolerance`. Drop unmatched rows.

    Both sides are unioned and sorted per block. Targets just after a boundary are copied into the previous block.
    """
    block_width = max(HOUR, 4 * tolerance)
    right_df = targets.select(
        *keys,
        F.col(target_time).alias("_time"),
        F.struct(*(name for name in targets.columns if name not in keys)).alias(
            "_target"
        ),
        F.explode(
            F.sequence(
                slot_no(add_interval(target_time, -tolerance), block_width),
                slot_no(target_time, block_width),
            )
        ).alias("_block"),
    )
    left_df = rows.withColumns(
        {"_time": F.col(time), "_block": slot_no(time, block_width)}
    )
    descending_window = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_time"), "_asks"
    )
    nearest_target = F.last("_target", ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .withColumn("_asks", F.col("_target").isNull())
        .withColumn("_target", nearest_target)
        .filter(
            F.col("_asks")
            & is_within_interval(time, f"_target.{target_time}", tolerance)
        )
        .select(*rows.columns, "_target.*")
    )


def runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    max_gap: timedelta,
    *,
    same: Sequence[str] = (),
    follows: str | None = None,
    totals: Mapping[str, tuple[Aggregate, Column]] | None = None,
    block: Block = None,
) -> DataFrame:
    """Sessionize each key's rows into maximal runs, with `started_at`, `ended_at`, `rows` and any `totals`.

    A row continues the previous row's run if the gap is at most `max_gap` and they match on
    the `same` columns. If `rows` has been filtered, `follows` names the column holding the timestamp
    of each row's predecessor before filtering; a run then also ends wherever a row was filtered out.
    `totals` maps each output column to an aggregate (`F.sum`, `F.min` or `F.max`) and its input expression.
    """
    totals = {"rows": (F.sum, F.lit(1)), **(totals or {})}
    micros = F.unix_micros(time)
    gap_cutoff = micros - to_micros(max_gap)
    block_window = Window.partitionBy(*keys, "_block").orderBy("_end")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    previous_end = F.lag("_end").over(block_window)

    def merge_segments(
        segments: DataFrame, can_merge: Column, *extra_aggs: Column
    ) -> DataFrame:
        unchanged = (
            F.col(name).eqNullSafe(F.lag(name).over(block_window)) for name in same
        )
        continues_run = reduce(
            and_, unchanged, can_merge & (previous_end >= F.col("_reach"))
        )
        return (
            segments.withColumn("_continues", F.coalesce(continues_run, F.lit(False)))
            .withColumn(
                "_start",
                F.max(F.when(~F.col("_continues"), F.col("_start"))).over(
                    running_window
                ),
            )
            .groupBy(*keys, "_block", "_start", *same)
            .agg(
                F.max("_end").alias("_end"),
                *(agg_func(name).alias(name) for name, (agg_func, _) in totals.items()),
                *extra_aggs,
            )
        )

    row_segments = _add_block_column(rows, keys, time, block).select(
        *keys,
        *same,
        "_block",
        micros.alias("_start"),
        micros.alias("_end"),
        (
            F.greatest(gap_cutoff, F.unix_micros(follows)) if follows else gap_cutoff
        ).alias("_reach"),
        *(value.alias(name) for name, (_, value) in totals.items()),
    )
    boundary_flags = {
        "_opens_block": previous_end.isNull(),
        "_closes_block": F.lead("_end").over(block_window).isNull(),
    }
    boundary_aggs = [
        F.min("_reach").alias("_reach"),
        *(F.max(name).alias(name) for name in boundary_flags),
    ]
    partial_runs = merge_segments(
        row_segments.withColumns(boundary_flags), F.lit(True), *boundary_aggs
    )

    # Only a block's first and last runs can cross a boundary. Null their `_block` so they share a window partition.
    partial_runs = partial_runs.withColumn(
        "_block",
        F.when(~(F.col("_opens_block") | F.col("_closes_block")), F.col("_block")),
    )
    merged_runs = merge_segments(
        partial_runs, F.col("_opens_block") & F.lag("_closes_block").over(block_window)
    )
    time_bounds = (
        F.timestamp_micros("_start").alias("started_at"),
        F.timestamp_micros("_end").alias("ended_at"),
    )
    return merged_runs.select(*keys, *same, *time_bounds, *totals)


def compute_balanced_blocks(
    rows: DataFrame, keys: Sequence[str], time: str, rows_per_block: int
) -> DataFrame | None:
    """Split keys with more than `rows_per_block` rows into consecutive blocks of about that size; None if no key has.

    Returns a zero-based `block_no` for each `second_no` in which a hot key has rows. Boundaries depend only on the data.
    """
    hot_keys = materialize(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_block)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return None
    hot_key_rows = lookup_join(
        rows.select(*keys, time), hot_keys, keys, "left_semi", spread_by=[time]
    )
    counts_per_second = hot_key_rows.groupBy(
        *keys, slot_no(time, _SECOND).alias("second_no")
    ).count()
    hour_no = F.floor(F.col("second_no") / 3600)
    running_counts = with_running_aggregate(
        counts_per_second,
        keys,
        "second_no",
        "so_far",
        F.sum,
        F.col("count"),
        block=hour_no,
    )
    block_no = F.floor((F.col("so_far") - F.col("count")) / rows_per_block)
    return materialize(
        running_counts.select(*keys, "second_no", block_no.alias("block_no"))
    )


def with_block_no(
    rows: DataFrame, keys: Sequence[str], time: str, blocks: DataFrame | None
) -> DataFrame:
    """Add each row's `block_no` from `compute_balanced_blocks`, defaulting to 0 for keys that were not split."""
    if blocks is None:
        return rows.withColumn("block_no", F.lit(0).cast("long"))
    with_second_no = rows.withColumn("second_no", slot_no(time, _SECOND))
    joined = lookup_join(
        with_second_no, blocks, [*keys, "second_no"], "left", spread_by=[time]
    )
    return joined.select(
        *rows.columns, F.coalesce("block_no", F.lit(0)).alias("block_no")
    )


def _add_block_column(
    rows: DataFrame, keys: Sequence[str], order: str, block: Block
) -> DataFrame:
    if isinstance(block, Column):
        return rows.withColumn("_block", block)
    hourly_blocks = rows.withColumn(
        "_block", slot_no(order, HOUR) if block is None else F.col(block)
    )
    if estimate_input_bytes(rows) >= MEASURE_FROM_BYTES:
        split_counts = hourly_blocks.groupBy(*keys, "_block").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias("_parts")
        )
        skewed_blocks = materialize(split_counts.filter(F.col("_parts") > 1))
        if not skewed_blocks.isEmpty():
            hour_fraction = F.pmod(
                F.unix_micros(order), F.lit(to_micros(HOUR))
            ) / to_micros(HOUR)
            split_no = F.floor(
                hour_fraction
                * F.least(F.coalesce("_parts", F.lit(1)), F.lit(_MAX_PARTS))
            )
            joined = lookup_join(
                hourly_blocks,
                skewed_blocks,
                [*keys, "_block"],
                "left",
                spread_by=[order],
            )
            return joined.select(
                *rows.columns, (F.col("_block") * _MAX_PARTS + split_no).alias("_block")
            )
    return hourly_blocks if block is None else rows.withColumnRenamed(block, "_block")


def _restore_block_column(rows: DataFrame, block: Block) -> DataFrame:
    was_renamed = isinstance(block, str) and block not in rows.columns
    return (
        rows.withColumnRenamed("_block", block) if was_renamed else rows.drop("_block")
    )
