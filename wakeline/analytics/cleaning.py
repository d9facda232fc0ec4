"""Outlier removal and simplification for vessel tracks.

Both algorithms are sequential: the result for a fix depends on the result for the previous one, which window
functions cannot express. Spark sorts the fixes, and each task scans its partition in chunks of bounded size. A
vessel id with too many fixes for one task is split into blocks whose boundaries depend only on its own fixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wakeline.analytics.tracks import MAX_GAP, POSITION_TOLERANCE_M
from wakeline.functions.batches import (
    haversine_m,
    iter_group_aligned_chunks,
    is_group_start,
)
from wakeline.functions.clock import DAY, slot_no, to_micros
from wakeline.functions.geo import EARTH_RADIUS_M, KNOT_M_PER_S, TOP_SPEED_KN
from wakeline.operators.sequence import compute_balanced_blocks, with_block_no
from wakeline.schemas import REPORT_KEY
from wakeline.sources.scratch import cached, materialize
from wakeline.sources.table import Layout, Table

TRUSTED_FIXES = Layout(
    "trusted_fixes",
    "user_id string, produced_at timestamp, latitude double, longitude double",
    REPORT_KEY,
    "produced_at",
)
REJECTED_FIXES = Layout(
    "rejected_fixes",
    "user_id string, produced_at timestamp, trusted_at timestamp, distance_m double",
    REPORT_KEY,
)

CHUNK_FIXES = 500_000
BLOCK_FIXES = 1_000_000

_DAY_KEY = ["user_id", "_day"]
_BLOCK_KEY = [*_DAY_KEY, "block_no"]

_MAX_GAP_MICROS = to_micros(MAX_GAP)
_INITIAL_LOOKAHEAD = 16
_LOOKAHEAD_FIX_BUDGET = 4096

# Approximating the tolerance circle by an inscribed polygon with this many sides loses about 0.5% of the tolerance.
_POLYGON_SIDES = 32
_NORMALS = np.stack(
    [
        np.cos(2 * np.pi * np.arange(_POLYGON_SIDES) / _POLYGON_SIDES),
        np.sin(2 * np.pi * np.arange(_POLYGON_SIDES) / _POLYGON_SIDES),
    ]
)


def flag_outlier_fixes(fixes: DataFrame) -> DataFrame:
    """Add `trusted_at` and `distance_m`, set for fixes the vessel could not have reached and null otherwise.

    The first fix of each vessel-day is trusted. A later fix is trusted if it is reachable from the last
    trusted fix at top speed, or if the last trusted fix is more than 30 minutes old.
    """
    with_day = fixes.withColumn("_day", slot_no("produced_at", DAY))
    blocks = compute_balanced_blocks(with_day, _DAY_KEY, "produced_at", BLOCK_FIXES)
    rows = with_block_no(with_day, _DAY_KEY, "produced_at", blocks)
    if blocks is None:
        return _flag_block_outliers(rows, None).drop("_day", "block_no")
    split_day_fixes = rows.join(
        blocks.select(_DAY_KEY).distinct(), _DAY_KEY, "left_semi"
    )
    entry_fixes = _find_block_entry_fixes(
        materialize(
            split_day_fixes.select(*_BLOCK_KEY, "produced_at", "latitude", "longitude")
        )
    )
    return _flag_block_outliers(rows, entry_fixes).drop("_day", "block_no")


def _find_block_entry_fixes(rows: DataFrame) -> DataFrame:
    """Return the entry fix (the last trusted fix before the block) for every block except the first of a day.

    All blocks are first evaluated in parallel as if each started a day. Blocks whose entry fix changes are recomputed
    until convergence. A track quickly converges to its initial result, so one extra iteration is usually enough.
    """
    last_trusted = F.max(
        F.when(
            F.col("trusted_at").isNull(),
            F.struct("produced_at", "latitude", "longitude"),
        )
    )
    preceding_blocks = (
        Window.partitionBy(*_DAY_KEY)
        .orderBy("block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def find_exit_fixes(blocks: DataFrame, entry_fixes: DataFrame | None) -> DataFrame:
        return (
            _flag_block_outliers(blocks, entry_fixes)
            .groupBy(*_BLOCK_KEY)
            .agg(last_trusted.alias("exit"))
        )

    exit_fixes, entry_fixes = materialize(find_exit_fixes(rows, None)), None
    while True:
        new_entry_fixes = (
            exit_fixes.select(
                *_BLOCK_KEY, F.max("exit").over(preceding_blocks).alias("entry")
            )
            .dropna()
            .select(*_BLOCK_KEY, "entry.*")
        )
        changed = materialize(
            new_entry_fixes
            if entry_fixes is None
            else new_entry_fixes.subtract(entry_fixes)
        )
        if changed.isEmpty():
            return new_entry_fixes
        recomputed = find_exit_fixes(
            rows.join(changed, _BLOCK_KEY, "left_semi"), changed
        )
        exit_fixes, entry_fixes = (
            materialize(
                exit_fixes.join(changed, _BLOCK_KEY, "left_anti").unionByName(
                    recomputed
                )
            ),
            new_entry_fixes,
        )


def _flag_block_outliers(rows: DataFrame, entry_fixes: DataFrame | None) -> DataFrame:
    """Flag outliers in each block independently, starting from its entry fix if it has one."""
    rows = rows.withColumn("_is_entry", F.lit(False))
    if entry_fixes is not None:
        rows = rows.unionByName(
            entry_fixes.withColumn("_is_entry", F.lit(True)), allowMissingColumns=True
        )
    schema = StructType(
        [
            *rows.schema,
            StructField("trusted_at", LongType()),
            StructField("distance_m", DoubleType()),
        ]
    )
    chunk_size = CHUNK_FIXES

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_aligned_chunks(batches, chunk_size, _BLOCK_KEY):
            time, latitude, longitude = _extract_coordinates(chunk)
            rejecting_idx = _find_rejecting_indices(
                time, latitude, longitude, is_group_start(chunk, _BLOCK_KEY)
            )
            is_trusted = rejecting_idx < 0
            distance = haversine_m(
                latitude[rejecting_idx], longitude[rejecting_idx], latitude, longitude
            )
            flagged = chunk.append_column(
                "trusted_at", pa.array(time[rejecting_idx], mask=is_trusted)
            )
            yield from flagged.append_column(
                "distance_m", pa.array(distance, mask=is_trusted)
            ).to_batches()

    flagged = (
        rows.repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "produced_at")
        .mapInArrow(flag_partition, schema)
    )
    block_fixes = flagged.filter(~F.col("_is_entry")).drop("_is_entry")
    return block_fixes.withColumn("trusted_at", F.timestamp_micros("trusted_at"))


def _find_rejecting_indices(
    time: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    is_block_start: np.ndarray,
) -> np.ndarray:
    """Return, for each fix, the index of the trusted fix it is unreachable from, or -1 if it is trusted."""

    def is_plausible(anchors, candidates: slice) -> np.ndarray:
        elapsed = time[candidates] - time[anchors]
        distance = haversine_m(
            latitude[anchors],
            longitude[anchors],
            latitude[candidates],
            longitude[candidates],
        )
        max_distance = (
            POSITION_TOLERANCE_M + elapsed / 1e6 * TOP_SPEED_KN * KNOT_M_PER_S
        )
        return (
            is_block_start[candidates]
            | (elapsed > _MAX_GAP_MICROS)
            | (distance <= max_distance)
        )

    # Consecutive fixes stay trusted until the next implausible jump, so only the jumps need a sequential scan.
    jump_starts = np.flatnonzero(~is_plausible(slice(0, -1), slice(1, None)))
    rejecting_idx = np.full(len(time), -1)
    cursor = 0
    while (jump_idx := np.searchsorted(jump_starts, cursor)) < len(jump_starts):
        anchor = jump_starts[jump_idx]
        lookahead = _INITIAL_LOOKAHEAD
        cursor = anchor + 1
        while cursor < len(time):
            plausible_mask = is_plausible(anchor, slice(cursor, cursor + lookahead))
            if plausible_mask.any():
                cursor += plausible_mask.argmax()
                break
            cursor = cursor + len(plausible_mask)
            lookahead = 2 * lookahead
        rejecting_idx[anchor + 1 : cursor] = anchor
    return rejecting_idx


def clean_tracks(fixes: DataFrame, trusted_table: Table, rejected_table: Table) -> None:
    """Classify fixes with `flag_outlier_fixes` and overwrite the trusted and rejected tables with the results."""
    with cached(fixes) as fixes, cached(flag_outlier_fixes(fixes)) as flagged:
        trusted_table.replace(flagged.filter(F.col("trusted_at").isNull()))
        rejected_table.replace(flagged.filter(F.col("trusted_at").isNotNull()))


def simplify_tracks(fixes: DataFrame, tolerance_m: float = 100) -> DataFrame:
    """Keep only the fixes needed to reconstruct the dropped ones within `tolerance_m` by interpolating in time.

    The result is independent of partitioning and chunk size. A vessel id is split only every `BLOCK_FIXES` fixes,
    so even a single very long track is spread across tasks. Each split retains at most two extra fixes.
    """
    chunk_size = CHUNK_FIXES
    block_key = ["user_id", "block_no"]

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_group_aligned_chunks(batches, chunk_size, block_key):
            time, latitude, longitude = _extract_coordinates(rows)
            is_track_start = is_group_start(rows, block_key) | (
                np.diff(time, prepend=time[0]) > _MAX_GAP_MICROS
            )
            yield from rows.filter(
                _select_retained_fixes(
                    time, latitude, longitude, is_track_start, tolerance_m
                )
            ).to_batches()

    rows = with_block_no(
        fixes,
        ["user_id"],
        "produced_at",
        compute_balanced_blocks(fixes, ["user_id"], "produced_at", BLOCK_FIXES),
    )
    ordered = rows.repartition(*block_key).sortWithinPartitions(
        *block_key, "produced_at"
    )
    return ordered.mapInArrow(simplify_partition, rows.schema).drop("block_no")


def _select_retained_fixes(
    time: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    is_track_start: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Return a mask of fixes to keep, greedily extending each segment as far as the interpolation tolerance allows.

    The search is vectorized across all tracks in the chunk.
    """
    tolerance_deg = np.degrees(tolerance_m / EARTH_RADIUS_M)
    cursors = np.flatnonzero(is_track_start)
    track_end_idx = np.append(cursors[1:] - 1, len(time) - 1)[
        np.cumsum(is_track_start) - 1
    ]
    # Scaling longitude at the latitude closest to the equator is conservative: it can only overestimate distances.
    east_scale = np.cos(np.radians(np.maximum(np.abs(latitude) - tolerance_deg, 0)))

    def scan_window(
        anchors: np.ndarray, lookahead: int
    ) -> tuple[np.ndarray, np.ndarray]:
        anchor_idx = anchors[:, None]
        window_idx = np.minimum(
            anchor_idx + np.arange(1, lookahead + 1), track_end_idx[anchor_idx]
        )
        elapsed = (time[window_idx] - time[anchor_idx])[:, :, None]
        delta_lon = (longitude[window_idx] - longitude[anchor_idx] + 180) % 360 - 180
        displacement = np.stack(
            [
                latitude[window_idx] - latitude[anchor_idx],
                delta_lon * east_scale[window_idx].max(axis=1)[:, None],
            ],
            axis=2,
        )
        velocity = displacement / elapsed @ _NORMALS
        # Each intermediate fix tightens the bounds on the velocities that pass within tolerance of it.
        bounds = np.minimum.accumulate(
            velocity + tolerance_deg * np.cos(np.pi / _POLYGON_SIDES) / elapsed, axis=1
        )
        reachable = (velocity[:, 1:] <= bounds[:, :-1]).all(axis=2) & (
            np.abs(delta_lon[:, 1:]) < 179.999
        )
        segment_ends = np.where(reachable, window_idx[:, 1:], anchor_idx + 1).max(
            axis=1
        )

        may_extend = (
            bounds[:, -1, : _POLYGON_SIDES // 2] + bounds[:, -1, _POLYGON_SIDES // 2 :]
            >= 0
        ).all(axis=1)
        return segment_ends, may_extend & (window_idx[:, -1] < track_end_idx[anchors])

    # Avoid recursion: a recursive closure is a reference cycle that keeps every chunk's arrays alive until a full GC.
    def find_segment_ends(anchors: np.ndarray, lookahead: int) -> np.ndarray:
        segment_ends = np.empty_like(anchors)
        is_active = np.ones(len(anchors), dtype=bool)
        while len(active_idx := np.flatnonzero(is_active)):
            batch_size = max(1, _LOOKAHEAD_FIX_BUDGET // lookahead)
            for start in range(0, len(active_idx), batch_size):
                batch_idx = active_idx[start : start + batch_size]
                segment_ends[batch_idx], is_active[batch_idx] = scan_window(
                    anchors[batch_idx], lookahead
                )
            lookahead *= 4
        return segment_ends

    # Skip the search from any fix whose next two fixes already impose incompatible latitude constraints.
    delta_lat_1 = latitude[1:-1] - latitude[:-2]
    delta_lat_2 = latitude[2:] - latitude[:-2]
    time_fraction = (time[1:-1] - time[:-2]) / np.maximum(time[2:] - time[:-2], 1)
    may_skip = (
        (np.abs(delta_lat_1 - delta_lat_2 * time_fraction) <= 2 * tolerance_deg)
        & ~is_track_start[1:-1]
        & ~is_track_start[2:]
    )
    candidate_anchors = np.append(np.flatnonzero(may_skip), len(time))

    skip_deltas = np.zeros(len(time), dtype=np.int8)
    while True:
        anchors = candidate_anchors[np.searchsorted(candidate_anchors, cursors)]
        anchors = anchors[anchors < track_end_idx[cursors]]
        if not len(anchors):
            return np.cumsum(skip_deltas) == 0
        cursors = find_segment_ends(anchors, _INITIAL_LOOKAHEAD)
        skip_deltas[anchors + 1] += 1
        skip_deltas[cursors] -= 1


def _extract_coordinates(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["produced_at"].cast(pa.int64()).to_numpy(),
        rows["latitude"].to_numpy(),
        rows["longitude"].to_numpy(),
    )
