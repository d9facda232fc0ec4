"""Run the declared data tests on topic records during streaming ingest.

Test failures don't stop the stream. Each batch's counts are written exactly once to the `ingest_tests` table and are
reported in the query progress as the observed metrics `data_tests`, so a listener can alert on them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from wakeline.functions.clock import HOUR, slot_no, slot_start
from wakeline.ingest.topic import decode_for_caching, get_valid_rows, get_rejected_rows
from wakeline.operators.columns import with_expensive_column
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import ACCEPTED_CODES, RAW_COLUMNS
from wakeline.sources.scratch import cached
from wakeline.sources.streams import start_batches
from wakeline.sources.table import Layout, Marks

INGEST_TESTS = Layout(
    "ingest_tests",
    "hour timestamp, batch_no bigint, test_name string, column_name string, checked_rows bigint, failing_rows bigint, "
    "stored_failing_rows bigint",
    ("hour", "batch_no", "test_name", "column_name"),
    "hour",
)
TESTS = (
    *(("not_null", name) for name in RAW_COLUMNS),
    *(("accepted_values", name) for name in ACCEPTED_CODES),
)
METRICS = "data_tests"

_COUNT_COLUMNS = ("checked_rows", "failing_rows", "stored_failing_rows")


def with_failures(decoded: DataFrame) -> DataFrame:
    """Add `failures`, a bitmask of the `TESTS` that a record fails, or null if the payload is not a JSON object.

    Only missing or null values fail `not_null`, and only out-of-range JSON integers fail `accepted_values`.
    """
    # A rejected record may contain an integer that overflows its column type, so re-parse the codes from the payload.
    payload_codes = (
        F.from_json(
            "payload", ", ".join(f"{name} {data_type}" for name in ACCEPTED_CODES)
        ).alias(data_type)
        for data_type in ("string", "variant")
    )
    df = with_expensive_column(decoded, "_sent", F.struct(*payload_codes))

    def fails_test(test_name: str, name: str) -> Column:
        if test_name == "not_null":
            return (
                F.col(name).isNull()
                if name == "consumed_at"
                else F.array_contains("absent", name)
            )
        is_quoted = F.schema_of_variant(f"_sent.variant.{name}").eqNullSafe("STRING")
        is_integer = F.col(f"_sent.string.{name}").rlike(r"\A-?[0-9]+\z") & ~is_quoted
        return F.coalesce(~F.col(name).between(*ACCEPTED_CODES[name]), is_integer)

    bitmask = sum(
        F.when(fails_test(*test), 1 << bit).otherwise(0)
        for bit, test in enumerate(TESTS)
    )
    return df.withColumn("failures", F.when(F.col("is_object"), bitmask)).drop("_sent")


def start_tested_ingest(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest topic records like `start_ingest`, and store each test's failure counts per batch and hour.

    The counts are observed during the raw table write to avoid a second pass. A batch is aggregated from its cached
    records instead if it spans multiple hours or its rows were already written before a restart.
    """
    raw = warehouse.raw
    quarantine = warehouse.topic_quarantine
    test_results = warehouse.table(INGEST_TESTS)
    hour_no = slot_no("consumed_at", HOUR)
    failures = F.col("failures")
    aggs = [
        *_failure_count_aggregates("", failures),
        *_failure_count_aggregates(
            "stored_", F.when(F.col("reason").isNull(), failures)
        ),
    ]

    def write_batch(batch: DataFrame, marks: Marks) -> None:
        with cached(batch) as cached_batch:
            counts = cached_batch.groupBy(hour_no.alias("hour_no")).agg(*aggs)
            if not raw.has_reached(marks):
                observation = Observation()
                observed = cached_batch.observe(
                    observation,
                    F.min(hour_no).alias("hour_no"),
                    F.max(hour_no).alias("last"),
                    *aggs,
                )
                raw.append_batch(get_valid_rows(observed, raw.layout.columns), marks)
                metrics = observation.get
                if metrics["checked_rows"] and metrics["hour_no"] == metrics["last"]:
                    single_row = cached_batch.sparkSession.range(1, numPartitions=1)
                    counts = single_row.withColumns(
                        {name: F.lit(value) for name, value in metrics.items()}
                    )
            [batch_no] = marks.values()
            test_results.append_batch(
                _unpivot_test_counts(counts).withColumn("batch_no", F.lit(batch_no)),
                marks,
            )
            quarantine.append_batch(get_rejected_rows(cached_batch), marks)

    stream = with_failures(decode_for_caching(records)).observe(
        METRICS, *_failure_count_aggregates("", failures)
    )
    return start_batches(
        stream, write_batch, [raw, test_results, quarantine], checkpoint, every
    )


def failed_tests(progress: StreamingQueryProgress) -> dict[tuple[str, str], int]:
    """Return the failing record count of each test that a batch failed, keyed by (test name, column name)."""
    metrics = progress.observedMetrics.get(METRICS)
    return {
        test: count for test in TESTS if metrics and (count := metrics["_".join(test)])
    }


def hourly_results(warehouse: Warehouse) -> DataFrame:
    """For each hour and test, return how many records were checked, how many failed, and how many of those were stored."""
    counts = warehouse.table(INGEST_TESTS).read()
    return counts.groupBy("hour", "test_name", "column_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _failure_count_aggregates(prefix: str, failures: Column) -> list[Column]:
    """Build aggregate expressions that count the checked rows and the rows failing each test."""
    counts = (
        F.count_if(failures.bitwiseAND(1 << bit) != 0) for bit in range(len(TESTS))
    )
    aliased_counts = (
        count.alias(prefix + "_".join(test))
        for count, test in zip(counts, TESTS, strict=True)
    )
    return [F.count(failures).alias(f"{prefix}checked_rows"), *aliased_counts]


def _unpivot_test_counts(counts: DataFrame) -> DataFrame:
    result_exprs = (
        F.struct(
            F.lit(test_name).alias("test_name"),
            F.lit(column_name).alias("column_name"),
            F.col(f"{test_name}_{column_name}").alias("failing_rows"),
            F.col(f"stored_{test_name}_{column_name}").alias("stored_failing_rows"),
        )
        for test_name, column_name in TESTS
    )
    hour = slot_start(F.col("hour_no").cast("long"), HOUR).alias("hour")
    return counts.filter(F.col("checked_rows") > 0).select(
        hour, "checked_rows", F.inline(F.array(*result_exprs))
    )
