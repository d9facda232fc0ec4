"""Exact percentiles without shuffling all of a group's values into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sequence import with_running_aggregate

_BANDS_PER_LOG_UNIT = 16


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the `count`, cumulative count (`at_or_below`) and group `total` per group and distinct non-null value.

    Pre-aggregation reduces the shuffle size, and the running count is partitioned into log-scale value bins.
    `weight` names an optional column of frequency weights.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("count"))
    )
    numeric_value = F.col(value_col).cast("double")
    log_bin = F.signum(numeric_value) * F.floor(
        F.log1p(F.abs(numeric_value)) * _BANDS_PER_LOG_UNIT
    )
    return with_running_aggregate(
        counts,
        keys,
        value_col,
        "at_or_below",
        F.sum,
        F.col("count"),
        block=log_bin.cast("int"),
        overall="total",
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a `cumulative_distribution` result."""
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, F.col(value_col))
    )
