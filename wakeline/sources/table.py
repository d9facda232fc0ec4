"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones exist, so a job that
fails midway loses rows. Here each write goes to a new folder,

    <table>/write=<label>-<id>/yyyymm=202502/day=2025-02-28/part-*.parquet

and then commits a small manifest, `<table>/_versions/<n>.json`, listing the folders that now make up the
table. If only some files in a folder were replaced, it lists the remaining files instead. Readers use the latest
manifest. The manifest also stores progress markers (*marks*), such as the last micro-batch written, which make
retried writes idempotent.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.clock import MICROSECOND, utc_day, yyyymm
from wakeline.operators.joins import fits_broadcast, lookup_join
from wakeline.operators.lookup import bloom_filter_options
from wakeline.operators.periods import (
    Period,
    filter_by_period,
    filter_by_periods,
    get_max_timestamp,
    get_covering_periods,
)
from wakeline.session import apply_required_settings
from wakeline.sources.files import Folder
from wakeline.sources.inputs import estimate_input_bytes
from wakeline.sources.scratch import cached

Marks = Mapping[str, int]
_Partitioner = Callable[[DataFrame, list[str]], DataFrame]

# Recurring jobs retain replaced files for this many further commits, so that in-flight queries can finish.
CHANGES_KEPT_FOR_READERS = 20

# Recurring jobs compact a day partition once it spans more than this many writes.
PIECES_PER_DAY = 32

_FOLDED_MARK = "folded"
_BYTES_PER_BUCKET = 256 * 1024**2
_MAX_BUCKETS = 65_536
_BYTES_PER_RANGE = 16 * 1024**2


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the rows that this job was rewriting. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Layout:
    """A table definition: name, schema, sort key, and the time column that partitions it by month and day.

    A `clustered` table co-locates each vessel's rows within a day. Rewritten days are also range-partitioned by key,
    so reading one vessel opens few files. With `buckets`, rows are bucketed by the `bucket_by` column into that many
    files per day, in a layout that the query planner can use; see `bucketed`.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time: str | None = None
    clustered: bool = False
    descriptions: tuple[tuple[str, str], ...] = ()
    buckets: int = 0
    bucket_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.names


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    descriptions: dict[str, str] = field(default_factory=dict)

    def has_reached(self, marks: Marks | None) -> bool:
        return bool(marks) and all(
            name in self.marks and self.marks[name] >= mark
            for name, mark in marks.items()
        )


class Table:
    """A versioned Parquet table. It reads as empty until the first write creates it.

    Every write takes optional `marks` and is a no-op if the table has already reached them. `on_change` is called
    with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        on_change: Callable | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self._on_change = on_change
        self._root = Folder(spark, path)
        self._versions = Folder(spark, self._root / "_versions")
        self._known = Version()
        self._retired: list[list[str]] = []

    @property
    def path(self) -> str:
        return self._root.path

    def exists(self) -> bool:
        return self._current().number > 0

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version (numbered from 1), or the latest by default."""
        if version_number is None:
            return self._current()
        return Version(
            version_number,
            **json.loads(self._versions.read_text(_version_file(version_number))),
        )

    def mark(self, name: str) -> int | None:
        """Return the last committed value of the named mark, if any."""
        return self._current().marks.get(name)

    def has_reached(self, marks: Marks | None) -> bool:
        """Return whether a write with these or later marks has already been committed."""
        return self._current().has_reached(marks)

    def writes(self) -> int:
        """Count the distinct writes that make up the current version."""
        return len({folder.split("/")[0] for folder in self._current().folders})

    def days(self, unless_label: str | None = None) -> list[date]:
        """List the non-empty day partitions, optionally ignoring writes labeled `unless_label`."""
        folders = self._current().folders
        return sorted(
            {
                _parse_partition_day(folder)
                for folder in folders
                if not folder.startswith(f"write={unless_label}-")
            }
        )

    def days_changed_since(self, version_number: int | None) -> list[date]:
        """List the days with files added or removed since the given version, or all days if it is None."""
        previous_folders = (
            self.version(version_number).folders if version_number else []
        )
        return sorted(
            {
                _parse_partition_day(folder)
                for folder in set(previous_folders) ^ set(self._current().folders)
            }
        )

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows from `since` (inclusive) to `until` (exclusive). Other days are pruned before file listing."""
        folders = self._current().folders
        if since:
            folders = [
                folder
                for folder in folders
                if _parse_partition_day(folder) >= since.astimezone(UTC).date()
            ]
        if until:
            folders = [
                folder
                for folder in folders
                if _parse_partition_day(folder) <= until.astimezone(UTC).date()
            ]
        return filter_by_period(self._rows(folders), self.layout.time, since, until)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given UTC days."""
        return self._rows(self._folders_of(days))

    def read_periods(self, periods: Sequence[Period]) -> DataFrame:
        """Read the given periods. Other days are pruned before file listing; other hours are filtered in the scan."""
        return filter_by_periods(
            self._rows(self._folders_during(periods)), self.layout.time, periods
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows for the hours present in `df`, possibly including some hours in between."""
        return self.read_periods(
            get_covering_periods(df, self.layout.time) if self.days() else []
        )

    def locate(
        self, df: DataFrame, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys of `df` that already exist in the table, with any extra `columns` and their source `_file`.

        Searches the hours present in `df`, or `among` if given: stored rows read earlier using `with_source_file`.
        """
        existing_df = with_source_file(self.read_around(df)) if among is None else among
        return self._stored_keys(
            df, existing_df.select(*self.layout.key, *columns, "_file")
        )

    def read_partitioned(self) -> DataFrame:
        """Read all rows, including `yyyymm` and `day` for partition pruning if the table is partitioned by time.

        Stored descriptions are attached as column comments, which `DESCRIBE` shows.
        """
        version = self._current()
        df = self._scan(version.folders).drop("write")
        comments = {
            name: {"comment": text} for name, text in version.descriptions.items()
        }
        return df.select(
            *(
                F.col(name).alias(name, metadata=comments.get(name, {}))
                for name in df.columns
            )
        )

    def read_by_write(self) -> DataFrame:
        """Read all rows with every partition column: `write`, plus `yyyymm` and `day` if partitioned by time."""
        return self._scan(self._current().folders)

    def high_water_mark(self) -> datetime | None:
        """Return the maximum of the time column, scanning only the latest day partition."""
        latest_day = self.days()[-1:]
        return (
            get_max_timestamp(self.read_days(latest_day), self.layout.time)
            if latest_day
            else None
        )

    def append(
        self,
        df: DataFrame,
        marks: Marks | None = None,
        spread: _Partitioner | None = None,
    ) -> None:
        """Append `df` without checking for existing keys. `spread` partitions the rows across write tasks."""
        self._change([], df, "append", marks, spread)

    def append_in_place(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append `df` without repartitioning. Use when an earlier shuffle has already distributed it well."""
        self.append(df, marks, lambda df, partition_cols: df)

    @contextmanager
    def appending_in_place(
        self, df: DataFrame, marks: Marks | None = None
    ) -> Iterator[DataFrame]:
        """Like `append_in_place`, but yield the staged rows and commit them only if the `with` block succeeds."""
        folders = self._write(df, "append", lambda df, partition_cols: df)
        yield self._rows(folders)
        self._publish([], folders, marks)

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Add `day` and range-partition `df` by day and key, into partitions small enough to sort in memory.

        Later operations by day and key need no further shuffle, nor does writing the result with `append_in_place`.
        """
        num_partitions = min(
            1 + estimate_input_bytes(df) // _BYTES_PER_RANGE, _MAX_BUCKETS
        )
        partition_args = (
            [num_partitions]
            if num_partitions
            > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            else []
        )
        return df.withColumn("day", utc_day(self.layout.time)).repartitionByRange(
            *partition_args, "day", *self.layout.key
        )

    def append_batch(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append a micro-batch without a shuffle. Each task writes its own files, which `fold` compacts later."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        self._change(
            [],
            df,
            "append",
            marks,
            spread=lambda df, partition_cols: df.coalesce(num_partitions),
        )

    def replace(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        self._change(self._current().folders, df, "replace", marks)

    def rewrite(
        self,
        days: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        marks: Marks | None = None,
        label: str = "rewrite",
    ) -> None:
        """Overwrite the given day partitions with the result of applying `transform` to their rows."""
        folders = self._folders_of(days)
        self._change(
            folders,
            transform(self._rows(folders)),
            label,
            marks,
            spread=self._clustered,
        )

    def fold(self, max_writes: int = 1) -> None:
        """Compact each day that spans more than `max_writes` writes into one folder. The data is unchanged."""
        writes_by_day = defaultdict(set)
        for folder in self._current().folders:
            writes_by_day[self.layout.time and _parse_partition_day(folder)].add(
                folder.split("/")[0]
            )
        fragmented_days = {
            day for day, names in writes_by_day.items() if len(names) > max_writes
        }
        self._fold(
            [
                folder
                for folder in self._current().folders
                if (self.layout.time and _parse_partition_day(folder))
                in fragmented_days
            ]
        )

    def tidy(self) -> None:
        """Run routine maintenance: compact fragmented days and delete files that this instance wrote and replaced.

        A day's new writes are compacted separately from already compacted ones, which limits write amplification.
        """
        folder_groups = defaultdict(list)
        for folder in self._current().folders:
            folder_groups[
                self.layout.time and _parse_partition_day(folder),
                folder.startswith(f"write={_FOLDED_MARK}-"),
            ].append(folder)
        fragmented_groups = [
            group
            for group in folder_groups.values()
            if len({folder.split("/")[0] for folder in group}) > PIECES_PER_DAY
        ]
        with suppress(ConcurrentModificationError):
            self._fold([folder for group in fragmented_groups for folder in group])
        self.sweep(CHANGES_KEPT_FOR_READERS)

    def drop(self, days: Collection[date]) -> None:
        """Drop whole day partitions without reading them."""
        self._publish(self._folders_of(days), [], None)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Marks | None = None,
        matched_df: DataFrame | None = None,
        matters: Column | None = None,
    ) -> None:
        """Merge `updates_df` by key: `merge_fn(existing_df, updates_df)` returns the rows that replace both.

        Only files containing a matched key are rewritten, so a late row with a new key causes no rewrite. The other
        rows in those files are copied without a shuffle, unless there are too many matched keys to broadcast.

        Pass `matched_df` if you have already called `locate` on the updates. `matters` is a predicate on its columns:
        an existing row that fails it has no effect on `merge_fn`, and is replaced without being read.
        """
        if self.has_reached(marks):
            return
        folders = self._current().folders
        if not (folders and self.layout.time):
            self._change(
                folders, merge_fn(self._rows(folders), updates_df), "merge", marks
            )
            return
        with cached(updates_df) as updates_df, cached(
            self.locate(updates_df) if matched_df is None else matched_df
        ) as matched_df:
            matters = F.lit(True) if matters is None else matters
            needs_read = dict(
                matched_df.groupBy("_file").agg(F.bool_or(matters)).collect()
            )
            matched_by_entry = defaultdict(list)
            manifest_entries = set(folders)
            for file in needs_read:
                matched_by_entry[
                    file if file in manifest_entries else file.rpartition("/")[0]
                ].append(file)
            matched_files = [
                file for matches in matched_by_entry.values() for file in matches
            ]
            unchanged_files = [
                file
                for entry, matches in matched_by_entry.items()
                for file in self._files_in(entry)
                if file not in matches
            ]
            existing_df, keys_df, unchanged_df = (
                self._rows(matched_files),
                matched_df.select(*self.layout.key),
                None,
            )
            if matched_files and fits_broadcast(keys_df):
                unchanged_df = existing_df.join(
                    F.broadcast(keys_df), keys_df.columns, "anti"
                )
                required_df = self._rows(
                    [file for file in matched_files if needs_read[file]]
                )
                existing_df = required_df.join(
                    F.broadcast(keys_df), keys_df.columns, "semi"
                )
            merged_df = merge_fn(existing_df.select(self.layout.columns), updates_df)
            if (
                unchanged_df is not None
                and len(matched_files) == 1
                and fits_broadcast(updates_df)
            ):
                # Write a small update to one file back as one file, or repeated corrections would create many small files.
                output_df = merged_df.to(self.layout.struct).unionByName(
                    unchanged_df.select(self.layout.columns)
                )
                new_folders = self._write(
                    output_df, "merge", lambda df, partition_cols: df.coalesce(1)
                )
            else:
                new_folders = self._write(merged_df, "merge", in_place=unchanged_df)
            self._publish(
                list(matched_by_entry),
                unchanged_files + new_folders,
                marks,
                retired=matched_files,
            )

    def upsert(self, updates_df: DataFrame, marks: Marks | None = None) -> None:
        """Replace the rows whose key is in `updates_df`, insert those with new keys, and keep all others."""
        if not self._current().folders:
            self.append(updates_df, marks)
            return
        with cached(updates_df) as updates_df:
            self.merge(
                updates_df,
                lambda existing_df, new_df: existing_df.join(
                    new_df, list(self.layout.key), "left_anti"
                ).unionByName(new_df),
                marks,
                matters=F.lit(False),
            )

    def sweep(self, retained_commits: int = 0) -> None:
        """Delete replaced folders that this instance wrote, keeping the last `retained_commits` for active readers."""
        while len(self._retired) > retained_commits:
            for folder in self._retired.pop(0):
                self._root.discard(folder)
                while (folder := folder.rpartition("/")[0]) and not self._root.glob(
                    f"{folder}/{{*=*,part-*}}"
                ):
                    self._root.discard(folder)

    def unused_folders(self) -> list[str]:
        """List folders and files not in the manifest. They can be deleted once no job is reading or writing the table."""
        manifest_entries = set(self._current().folders)
        partially_referenced = {
            name.rpartition("/")[0]
            for name in manifest_entries
            if _is_parquet_file(name)
        }
        existing_paths = (
            set(
                self._root.glob(
                    "write=*/yyyymm=*/day=*" if self.layout.time else "write=*"
                )
            )
            - partially_referenced
        )
        existing_paths.update(
            file for folder in partially_referenced for file in self._files_in(folder)
        )
        return [self._root / name for name in sorted(existing_paths - manifest_entries)]

    def _fold(self, folders: list[str]) -> None:
        if folders:
            self._change(
                folders, self._rows(folders), _FOLDED_MARK, None, spread=self._clustered
            )

    def _files_in(self, folder: str) -> list[str]:
        return (
            [folder]
            if _is_parquet_file(folder)
            else self._root.glob(f"{folder}/part-*")
        )

    def _folders_during(self, periods: Sequence[Period]) -> list[str]:
        day_ranges = [
            (since.date(), (until - MICROSECOND).date() if until else date.max)
            for since, until in periods
        ]
        return [
            name
            for name in self._current().folders
            if any(
                first <= _parse_partition_day(name) <= last
                for first, last in day_ranges
            )
        ]

    def _folders_of(self, days: Collection[date]) -> list[str]:
        days = set(days)
        return [
            folder
            for folder in self._current().folders
            if _parse_partition_day(folder) in days
        ]

    def _stored_keys(self, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Semi-join `existing_df` to the keys of `updates_df`. Skips computing the keys if there are no files to scan."""
        if not estimate_input_bytes(existing_df):
            return existing_df.limit(0)
        keys_df = updates_df.select(*self.layout.key).distinct()
        return lookup_join(
            existing_df, keys_df, keys_df.columns, "left_semi", spread_by=["_file"]
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = (
            self.layout.schema
            + ", write string"
            + (", yyyymm int, day date" if self.layout.time else "")
        )
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(
            *(self._root / folder for folder in folders)
        )

    def _rows(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).select(self.layout.columns)

    def _change(
        self,
        old_folders: list[str],
        df: DataFrame,
        label: str,
        marks: Marks | None,
        spread: _Partitioner | None = None,
    ) -> None:
        if not self.has_reached(marks):
            self._publish(old_folders, self._write(df, label, spread), marks)

    def _evenly(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Rebalance by day and, if clustered, by a hash of the vessel. AQE evens out partition sizes without sampling."""
        if not self.layout.clustered:
            return df.hint("rebalance", *(partition_cols or self.layout.key))
        num_buckets = min(
            1 + estimate_input_bytes(df) // _BYTES_PER_BUCKET, _MAX_BUCKETS
        )
        bucketed_df = df.withColumn(
            "_bucket", F.pmod(F.hash(self.layout.key[0]), F.lit(num_buckets))
        )
        return bucketed_df.hint("rebalance", *partition_cols, "_bucket").drop("_bucket")

    def _clustered(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        if not self.layout.clustered:
            return self._evenly(df, partition_cols)
        # Salt with the source partition ID so that a range can be split even if all its rows share one key.
        salted_df = df.withColumn("_source", F.spark_partition_id())
        return salted_df.repartitionByRange(
            *partition_cols, *self.layout.key, "_source"
        ).drop("_source")

    def _write(
        self,
        df: DataFrame,
        label: str,
        spread: _Partitioner | None = None,
        in_place: DataFrame | None = None,
    ) -> list[str]:
        """Write `df` to a new folder, in files sorted by key, and return its partition folders.

        The `in_place` rows are already well distributed, so they are written without a shuffle.
        """
        apply_required_settings(df.sparkSession)
        time_col = self.layout.time
        partition_cols = (
            {"yyyymm": yyyymm(time_col), "day": utc_day(time_col)} if time_col else {}
        )
        sort_cols = [*partition_cols, *self.layout.key]
        df = (spread or self._evenly)(
            df.to(self.layout.struct).withColumns(partition_cols), list(partition_cols)
        )
        if in_place is not None:
            df = df.unionByName(in_place.withColumns(partition_cols))
        write_folder = self._root.reserve(f"write={label}")
        writer = df.sortWithinPartitions(*sort_cols).write.partitionBy(*partition_cols)
        self._save(
            writer.options(**bloom_filter_options("user_id")), self._root / write_folder
        )
        folders = (
            self._root.glob(f"{write_folder}/yyyymm=*/day=*")
            if time_col
            else [write_folder]
        )
        if not folders:
            self._root.discard(write_folder)
        return folders

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _publish(
        self,
        old_folders: list[str],
        new_folders: list[str],
        marks: Marks | None,
        retired: list[str] | None = None,
    ) -> None:
        """Commit a manifest that replaces `old_folders` with `new_folders`, preserving concurrent appends."""
        while not (base_version := self._current()).has_reached(marks):
            if not set(old_folders) <= set(base_version.folders):
                raise ConcurrentModificationError(self.path)
            folders = sorted(set(base_version.folders) - set(old_folders)) + new_folders
            descriptions = base_version.descriptions | dict(self.layout.descriptions)
            manifest = {
                "folders": folders,
                "marks": {**base_version.marks, **(marks or {})},
                "descriptions": descriptions,
            }
            if self._versions.publish_text(
                _version_file(base_version.number + 1), json.dumps(manifest, indent=1)
            ):
                self._retired.append(
                    [name for name in retired or old_folders if self._root.is_own(name)]
                )
                if self._on_change:
                    self._on_change(self)
                return
            if self._current().number == base_version.number:
                raise OSError(f"Cannot publish a new version of {self.path}")

    def _current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids listing all manifests."""
        version_number, step = self._known.number, 1
        while step:
            if self._versions.exists(_version_file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number != self._known.number:
            self._known = self.version(version_number)
        return self._known


def _version_file(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _parse_partition_day(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("day=")[2].partition("/")[0])


def _is_parquet_file(name: str) -> bool:
    return name.endswith(".parquet")


def with_source_file(df: DataFrame) -> DataFrame:
    """Add each row's source file as `_file`. `df` must be read directly from a time-partitioned table."""
    return df.withColumn("_file", F.substring_index("_metadata.file_path", "/", -4))


def produced_since(source: Table | DataFrame, since: datetime | None) -> DataFrame:
    """Return the reports in a table or DataFrame produced at or after `since`, or all reports if it is None."""
    return (
        source.read(since)
        if isinstance(source, Table)
        else filter_by_period(source, "produced_at", since)
    )


def produced_during(source: Table | DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the reports in a table or DataFrame produced during the given periods."""
    return (
        source.read_periods(periods)
        if isinstance(source, Table)
        else filter_by_periods(source, "produced_at", periods)
    )
