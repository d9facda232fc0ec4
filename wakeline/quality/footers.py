"""Row counts, null counts and code ranges from Parquet footer statistics, without scanning any rows.

The cost scales with the number of files. Spark supports aggregate pushdown only in its V2 Parquet source, and only when
grouping by all partition columns or by none, so these queries run in a separate session.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.quality.checks import run_source_tests
from wakeline.schemas import ACCEPTED_CODES, RAW_COLUMNS
from wakeline.session import clone_session
from wakeline.sources.table import Table

_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def row_count(table: Table) -> DataFrame:
    """Return a single row with the row count of any table as `stored_rows`."""
    return _read_with_pushdown(table).agg(F.count("*").alias("stored_rows"))


def daily_inventory(raw: Table) -> DataFrame:
    """For each day of the raw table, return the row count, the null count, and the min and max of each code.

    `passes_tests` indicates whether the day passes all declared data tests; these statistics alone determine that.
    """
    specs = [
        (f"{stat}_{name}", agg, name)
        for name in ACCEPTED_CODES
        for stat, agg in (("min", F.min), ("max", F.max))
    ]
    ranges = (agg(name).alias(alias) for alias, agg, name in specs)
    non_null_counts = (F.count(name).alias(name) for name in RAW_COLUMNS)
    partition_stats = (
        _read_with_pushdown(raw)
        .groupBy("write", "yyyymm", "day")
        .agg(F.count("*").alias("rows"), *non_null_counts, *ranges)
    )
    daily_stats = partition_stats.groupBy("day").agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(sum(F.col("rows") - F.col(name) for name in RAW_COLUMNS)).alias(
            "null_values"
        ),
        *(agg(alias).alias(alias) for alias, agg, _ in specs),
    )
    passes_tests = F.col("null_values") == 0
    for name, (min_code, max_code) in ACCEPTED_CODES.items():
        passes_tests &= (F.col(f"min_{name}") >= min_code) & (
            F.col(f"max_{name}") <= max_code
        )
    return daily_stats.withColumn("passes_tests", passes_tests)


def failing_days(raw: Table) -> list[date]:
    """Return the days with at least one row that fails a data test."""
    return sorted(
        day
        for (day,) in daily_inventory(raw)
        .filter(~F.col("passes_tests"))
        .select("day")
        .collect()
    )


def run_stored_tests(raw: Table) -> DataFrame:
    """Return the `run_source_tests` results for the whole table, scanning only days whose footers show a failure."""
    return run_source_tests(raw.read_days(failing_days(raw)))


def _read_with_pushdown(table: Table) -> DataFrame:
    return Table(
        clone_session(table.spark, _PUSHDOWN_SETTINGS), table.path, table.layout
    ).read_by_write()
