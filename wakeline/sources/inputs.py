"""Readers for the input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import INPUT_SCHEMAS

# Spark reports a very large `sizeInBytes` when the actual size is unknown.
_UNKNOWN_SIZE = 1 << 60


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history, including every version of each report."""
    return read_input(spark, data_dir, "position_reports")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the files and cached data that `df` reads without running a job, ignoring unknown sizes."""
    query_execution = df._jdf.queryExecution()
    sizes = _leaf_sizes(query_execution.withCachedData())
    if max(sizes) >= _UNKNOWN_SIZE:
        # A catalog table's size is only known after partition pruning. Other plans can skip the optimizer.
        sizes = _leaf_sizes(query_execution.optimizedPlan())
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _leaf_sizes(plan) -> list[int]:
    leaves = plan.collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
