"""Incremental refresh of a table derived from a query, recomputing only the days that changed in its sources.

A high-water mark misses late-arriving rows and corrections. Diffing two of a table's file manifests identifies every
day that was appended to, merged into or expired, without reading any rows. Those days are recomputed in full,
so the query may use non-additive operations such as distinct counts, percentiles and window functions.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.clock import utc_day, yyyymm
from wakeline.sources.table import Table


class ChangedDays:
    """Tracks which days of `target` are `due` for a refresh because its `sources` changed since the last write.

    Each output day depends on source rows from that day and `overlap_days` on either side. If there is no target,
    or it lacks a recorded version for any source, all days are refreshed.
    """

    def __init__(
        self, target: Table | None, sources: Sequence[Table], overlap_days: int = 0
    ):
        self._sources = sources
        self._overlap = overlap_days
        self._marks = {
            f"version of {source.layout.name}": source.version().number
            for source in sources
        }
        processed_versions = [target and target.mark(name) for name in self._marks]
        self._is_whole = None in processed_versions
        changed_days = (
            source.days_changed_since(None if self._is_whole else version)
            for source, version in zip(sources, processed_versions, strict=True)
        )
        self.due = _expand_days(set().union(*changed_days), overlap_days)

    @contextmanager
    def shown(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily restrict the session's source views to the days needed to recompute the `due` days."""
        original_views = {
            source.layout.name: spark.table(source.layout.name)
            for source in self._sources
        }
        try:
            for source in self._sources:
                df, time_col = (
                    source.read_days(_expand_days(self.due, self._overlap)),
                    source.layout.time,
                )
                df = df.withColumns(
                    {"yyyymm": yyyymm(time_col), "day": utc_day(time_col)}
                )
                df.createOrReplaceTempView(source.layout.name)
            yield
        finally:
            for name, df in original_views.items():
                spark.catalog.dropTempView(name)
                df.createTempView(name)

    def is_due(self, time_col: str) -> Column:
        return utc_day(time_col).isin(self.due)

    def without_margins(self, df: DataFrame, time_col: str) -> DataFrame:
        """Drop the results for days surrounding the `due` days, as they were computed from incomplete input."""
        margin_days = sorted(
            set(_expand_days(self.due, 2 * self._overlap)) - set(self.due)
        )
        return df.filter(
            F.col(time_col).isNull() | ~utc_day(time_col).isin(margin_days)
        )

    def store(self, target: Table, df: DataFrame) -> None:
        """Overwrite the `due` days with `df` and record the source versions in a single commit."""
        if self._is_whole:
            target.replace(df, None if target.has_reached(self._marks) else self._marks)
        elif self.due:
            target.rewrite(self.due, lambda _: df, self._marks)


def _expand_days(days: Collection[date], padding: int) -> list[date]:
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-padding, padding + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]
