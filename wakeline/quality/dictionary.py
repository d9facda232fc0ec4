"""Data dictionary for the raw table: column descriptions and value statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wakeline.plans.warehouse import RAW, Warehouse
from wakeline.schemas import COLUMN_METADATA


def describe_raw(warehouse: Warehouse) -> DataFrame:
    """Return one row per column with its description, unit, not-available code and value range excluding that code.

    Profiles all stored rows in a single pass. Only numeric columns have a range.
    """
    profile_exprs = []
    for ordinal, field in enumerate(RAW.struct, 1):
        metadata = COLUMN_METADATA[field.name]
        value = F.col(field.name)
        is_unavailable = value.isNotNull() & value.eqNullSafe(
            F.lit(metadata.not_available).cast(field.dataType)
        )
        available_value = (
            F.when(~is_unavailable, value)
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        profile_exprs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("column_no"),
                F.lit(metadata.unit).cast("string").alias("unit"),
                F.lit(metadata.not_available)
                .cast("double")
                .alias("not_available_code"),
                F.count_if(is_unavailable).alias("not_available_rows"),
                F.min(available_value.cast("double")).alias("min_value"),
                F.max(available_value.cast("double")).alias("max_value"),
            )
        )
    stats = (
        warehouse.raw.read()
        .agg(F.array(*profile_exprs).alias("entries"))
        .select(F.inline("entries"))
    )
    descriptions = warehouse.sql(f"DESCRIBE {RAW.name}").select(
        F.col("col_name").alias("column_name"), F.col("comment").alias("description")
    )
    return stats.join(descriptions, "column_name").select(
        "column_name", "column_no", "description", *stats.columns[2:]
    )
