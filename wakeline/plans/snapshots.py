"""SCD Type 2 history tables, which store every version of a key, valid from `valid_from` up to `valid_to`.

These tables are partitioned by day on `valid_to`. Current versions share one far-future partition, and a run reads and
rewrites only that partition, regardless of history size. Point-in-time queries skip versions that were closed earlier.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import MICROSECOND, timestamp_lit, to_micros
from wakeline.sources.table import Layout, Table

OPEN_VALID_TO = datetime(9999, 1, 1, tzinfo=UTC)
VALIDITY_COLUMNS = ("valid_from", "valid_to")

_SNAPSHOT_MARK = "snapshot_as_of"


def history_layout(name: str, schema: str, key: Sequence[str]) -> Layout:
    """Return the history table layout for the given schema and key."""
    return Layout(
        name,
        f"{schema}, valid_from timestamp, valid_to timestamp",
        (*key, "valid_from"),
        "valid_to",
    )


def record_snapshot(history: Table, snapshot: DataFrame, as_of: datetime) -> None:
    """Record `snapshot`, which must have one row per key, as the current versions effective from `as_of`.

    A changed row closes its previous version and opens a new one, a deleted key closes its version, and an unchanged
    row adds nothing. Comparisons are null-safe, including keys. A run that isn't later than the last one is a no-op.
    """
    key = history.layout.key[:-1]
    marks = {_SNAPSHOT_MARK: to_micros(as_of)}
    history.rewrite(
        [OPEN_VALID_TO.date()],
        lambda current: _merge_scd2_states(current, snapshot, key, as_of),
        marks,
        "snapshot",
    )


def is_history_table(table: Table) -> bool:
    """Return whether a snapshot has been recorded in this table."""
    return table.mark(_SNAPSHOT_MARK) is not None


def read_snapshot_as_of(history: Table, as_of: datetime) -> DataFrame:
    """Return the rows of the latest snapshot at or before `as_of`."""
    return (
        history.read(since=as_of + MICROSECOND)
        .filter(F.col("valid_from") <= timestamp_lit(as_of))
        .drop(*VALIDITY_COLUMNS)
    )


def _merge_scd2_states(
    current: DataFrame, snapshot: DataFrame, key: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return the unchanged, closed and new versions that replace `current`. Each side is read once, in one join."""
    key_struct = F.struct(*key).alias("key")
    row_struct = F.struct(*current.drop(*VALIDITY_COLUMNS).columns)
    before = current.select(key_struct, row_struct.alias("old"), "valid_from")
    after = snapshot.select(key_struct, row_struct)
    old = F.col("old")
    new = F.col("new")
    snapshot_time = timestamp_lit(as_of)
    open_end = timestamp_lit(OPEN_VALID_TO)
    is_unchanged = old.eqNullSafe(new)

    def build_version(row: Column, start: Column, end: Column) -> Column:
        return F.when(
            row.isNotNull(),
            F.struct(
                row.alias("row"), start.alias("valid_from"), end.alias("valid_to")
            ),
        )

    old_version = build_version(
        old,
        F.col("valid_from"),
        F.when(is_unchanged, open_end).otherwise(snapshot_time),
    )
    versions = F.array_compact(
        F.array(
            old_version,
            F.when(~is_unchanged, build_version(new, snapshot_time, open_end)),
        )
    )
    return (
        before.join(after.toDF("key", "new"), "key", "full")
        .select(F.inline(versions))
        .select("row.*", *VALIDITY_COLUMNS)
    )
