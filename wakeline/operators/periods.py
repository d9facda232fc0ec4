"""Time range filters and helpers for finding the time ranges a DataFrame covers."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import (
    EPOCH,
    HOUR,
    from_micros,
    timestamp_lit,
    slot_no,
    utc_day,
)

# Half-open interval [start, end). The end is None if the period includes the last representable hour.
Period = tuple[datetime, datetime | None]

# Maximum number of periods in a single filter predicate.
MAX_PERIODS = 48


def filter_by_period(
    df: DataFrame,
    time_col: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the rows from `since` (inclusive) to `until` (exclusive). Either bound may be omitted."""
    if since:
        df = df.filter(F.col(time_col) >= timestamp_lit(since))
    if until:
        df = df.filter(F.col(time_col) < timestamp_lit(until))
    return df


def filter_by_periods(
    df: DataFrame, time_col: str, periods: Sequence[Period]
) -> DataFrame:
    """Return the rows in any of the `periods`, using predicates that can be pushed down to the Parquet scan."""
    predicates = [
        (F.col(time_col) >= timestamp_lit(since))
        & (F.col(time_col) < timestamp_lit(until) if until else F.lit(True))
        for since, until in periods
    ]
    return df.filter(reduce(or_, predicates, F.lit(False)))


def get_covering_periods(df: DataFrame, time_col: str) -> list[Period]:
    """Return up to `MAX_PERIODS` hour-aligned periods that cover `time_col`, split at the largest gaps."""
    hours = sorted(
        hour
        for (hour,) in df.select(slot_no(time_col, HOUR)).dropna().distinct().collect()
    )
    gaps = [(before, after) for before, after in pairwise(hours) if after - before > 1]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1])
    first_hours = hours[:1] + [after for _, after in gaps]
    last_hours = [before for before, _ in gaps] + hours[-1:]
    max_hour = (datetime.max.replace(tzinfo=EPOCH.tzinfo) - EPOCH) // HOUR
    return [
        (EPOCH + first * HOUR, EPOCH + (last + 1) * HOUR if last < max_hour else None)
        for first, last in zip(first_hours, last_hours, strict=True)
    ]


def get_max_timestamp(df: DataFrame, time_col: str) -> datetime | None:
    """Return the latest timestamp in `time_col`, or None if there are no rows."""
    return _collect_timestamp(df, F.max(time_col))


def get_min_timestamp(df: DataFrame, time_col: str) -> datetime | None:
    """Return the earliest timestamp in `time_col`, or None if there are no rows."""
    return _collect_timestamp(df, F.min(time_col))


def get_distinct_days(df: DataFrame, time_col: str) -> list[date]:
    """Collect the distinct UTC days in `time_col`. The result size depends on the date range, not the row count."""
    return [day for (day,) in df.select(utc_day(time_col)).distinct().collect()]


def _collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    micros = df.agg(F.unix_micros(agg_expr)).collect()[0][0]
    return None if micros is None else from_micros(micros)
