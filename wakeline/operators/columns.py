"""Add columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator, so that downstream filters reuse its value instead of re-evaluating `expr`."""
    return rows.select("*", F.explode(F.array(expr)).alias(name))
