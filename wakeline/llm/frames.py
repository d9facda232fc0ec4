"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_columns(input_df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `working_cols` alongside it."""
    return input_df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items())
    )


def unwrap_columns(wrapped_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the original columns and append `result_cols`, replacing any original column of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    original_cols = (F.col("row")[name].alias(name) for name in names)
    return wrapped_df.select(
        *original_cols, *(value.alias(name) for name, value in result_cols.items())
    )
