"""Data quality checks for the raw table and the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import has_position
from wakeline.ingest.topic import RECORD_FIELDS
from wakeline.operators.decode import decode_json
from wakeline.plans.warehouse import STAGING
from wakeline.schemas import (
    ACCEPTED_CODES,
    MIN_TIME_NOT_AVAILABLE_CODE,
    LATITUDE_NOT_AVAILABLE,
    LONGITUDE_NOT_AVAILABLE,
    RAW_COLUMNS,
    Field,
)
from wakeline.sources.scratch import cached
from wakeline.sources.table import Layout, Table

VALID_REPORTS = Layout("valid_reports", STAGING.schema, STAGING.key, STAGING.time)
POSITION_QUARANTINE = Layout(
    "position_quarantine", f"{STAGING.schema}, reason string", STAGING.key, STAGING.time
)


def _invalid_code_or_null(name: str) -> Column:
    """Return the code if it is outside its accepted range, otherwise null."""
    return F.when(~F.col(name).between(*ACCEPTED_CODES[name]), F.col(name))


def run_source_tests(raw: DataFrame) -> DataFrame:
    """Run `not_null` on every raw column and `accepted_values` on every code column, returning one row per test.

    All tests share one scan. For `accepted_values`, `failures` is the number of distinct invalid values.
    """
    # Rows with valid codes all fall into one group, so partial aggregation leaves very little to shuffle.
    counts_by_invalid_codes = raw.groupBy(
        *(_invalid_code_or_null(name).alias(f"bad_{name}") for name in ACCEPTED_CODES)
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in RAW_COLUMNS
        ),
    )

    def build_result(
        test_name: str, column_name: str, failures: Column, failing_rows: Column
    ) -> Column:
        counts = {"failures": failures, "failing_rows": failing_rows}
        return F.struct(
            F.lit(test_name).alias("test_name"),
            F.lit(column_name).alias("column_name"),
            *(
                F.coalesce(count, F.lit(0)).cast("bigint").alias(alias)
                for alias, count in counts.items()
            ),
        )

    result_exprs = [
        build_result("not_null", name, F.sum(f"null_{name}"), F.sum(f"null_{name}"))
        for name in RAW_COLUMNS
    ]
    for name in ACCEPTED_CODES:
        invalid_code = F.col(f"bad_{name}")
        result_exprs.append(
            build_result(
                "accepted_values",
                name,
                F.size(F.collect_set(invalid_code)),
                F.sum(F.when(invalid_code.isNotNull(), F.col("rows"))),
            )
        )
    results = counts_by_invalid_codes.agg(
        F.array(*result_exprs).alias("outcomes")
    ).select(F.inline("outcomes"))
    return results.withColumn("passed", F.col("failures") == 0)


def all_passed(results: DataFrame) -> bool:
    """Return whether every test in `results` passed."""
    return results.filter(~F.col("passed")).isEmpty()


def summarize_invalid_codes(raw: DataFrame) -> DataFrame:
    """Return the row count, vessel count and first and last occurrence of each invalid code."""
    invalid_codes = [
        _invalid_code_or_null(name).cast("int").alias(name) for name in ACCEPTED_CODES
    ]
    return (
        raw.select("user_id", "produced_at", *invalid_codes)
        .filter(F.coalesce(*ACCEPTED_CODES).isNotNull())
        .unpivot(
            ["user_id", "produced_at"], list(ACCEPTED_CODES), "column_name", "bad_value"
        )
        .filter(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("user_id").alias("vessels"),
            F.min("produced_at").alias("first_at"),
            F.max("produced_at").alias("last_at"),
        )
    )


def missing_record_fields(records: DataFrame) -> DataFrame:
    """For each record field, count the payloads in which it is missing or null. Only JSON objects are checked."""
    untyped_fields = {name: Field(name, "", "any", "string") for name in RECORD_FIELDS}
    json_objects = decode_json(
        records.select("payload"), "payload", untyped_fields
    ).filter("is_object")
    counts = json_objects.agg(
        F.count("*").alias("checked_rows"),
        *(
            F.count_if(F.array_contains("absent", name)).alias(name)
            for name in RECORD_FIELDS
        ),
    )
    per_field = counts.unpivot(
        "checked_rows", list(RECORD_FIELDS), "field_name", "null_rows"
    )
    return per_field.select(
        "field_name",
        "checked_rows",
        "null_rows",
        (F.col("null_rows") == 0).alias("passed"),
    )


def split_by_position(
    staged: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Write reports with valid coordinates to `valid_table`, and the rest, with a reason, to `quarantine_table`."""
    is_unavailable = (F.col("latitude") == LATITUDE_NOT_AVAILABLE) & (
        F.col("longitude") == LONGITUDE_NOT_AVAILABLE
    )
    is_valid = F.coalesce(has_position(), F.lit(False))
    with cached(staged) as staged:
        valid_table.replace(staged.filter(is_valid))
        reason = F.when(is_unavailable, "not_available").otherwise("out_of_range")
        quarantine_table.replace(staged.filter(~is_valid).withColumn("reason", reason))


def sensor_profile(staged: DataFrame) -> DataFrame:
    """For each vessel, return the number of reports missing each reading and the fraction of complete reports."""
    missing_conditions = {
        "no_position": ~has_position(),
        "no_speed": F.col("sog").isNull(),
        "no_course": F.col("cog").isNull(),
        "no_heading": F.col("true_heading").isNull(),
        "no_turn": F.col("rate_of_turn").isNull(),
        "no_clock": F.col("utc_second") >= MIN_TIME_NOT_AVAILABLE_CODE,
    }
    return staged.groupBy("user_id").agg(
        F.count("*").alias("reports"),
        *(
            F.count_if(is_missing).alias(name)
            for name, is_missing in missing_conditions.items()
        ),
        F.avg((~F.greatest(*missing_conditions.values())).cast("int")).alias(
            "full_share"
        ),
    )
