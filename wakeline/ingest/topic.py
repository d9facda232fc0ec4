"""Serialization, ingestion and export of topic records (one flat JSON object per report)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import RECORD_TIME_FORMAT
from wakeline.operators.columns import with_expensive_column
from wakeline.operators.decode import decode_json
from wakeline.plans.history import compact
from wakeline.schemas import RAW_COLUMNS, REPORT_FIELDS, Field
from wakeline.sources.scratch import cached
from wakeline.sources.streams import start_batches
from wakeline.sources.table import Marks, Table

RECORD_FIELDS = {
    field.name: field
    for field in (*REPORT_FIELDS, Field("produced_at", "", "time", "timestamp"))
}


class ExportMismatchError(RuntimeError):
    """Raised when exported records don't match the source reports on read-back."""


def record_payload() -> Column:
    """Serialize a report to the JSON `payload` of a topic record."""
    options = {"timestampFormat": RECORD_TIME_FORMAT, "timeZone": "UTC"}
    return F.to_json(F.struct(*RECORD_FIELDS), options).alias("payload")


def decode_records(records: DataFrame) -> DataFrame:
    """Parse the record fields, adding a rejection `reason` and the first failing `field_name` for invalid records."""
    first_missing = F.get("absent", 0)
    first_invalid = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in RECORD_FIELDS)
    )
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(first_missing.isNotNull(), "incomplete")
        .when(first_invalid.isNotNull(), "bad_value")
    )
    field_name = F.when(F.col("is_object"), F.coalesce(first_missing, first_invalid))
    validated = with_expensive_column(
        decode_json(records, "payload", RECORD_FIELDS), "reason", reason
    )
    return validated.withColumn("field_name", field_name)


def get_valid_rows(
    decoded: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return the valid decoded records, projected to the raw table's `columns`."""
    return decoded.filter(F.col("reason").isNull()).select(*columns)


def get_rejected_rows(decoded: DataFrame) -> DataFrame:
    """Return the invalid decoded records with their topic partition and offset."""
    rejected = decoded.filter(F.col("reason").isNotNull())
    return rejected.select(
        "topic_partition",
        "record_offset",
        "consumed_at",
        "reason",
        "field_name",
        "payload",
    )


def decode_for_caching(records: DataFrame) -> DataFrame:
    """Decode records, keeping the payload only for rejected rows to reduce cache size."""
    return decode_records(records).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def start_ingest(
    records: DataFrame,
    raw: Table,
    quarantine: Table,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream of topic records to the raw table without deduplication, and quarantine invalid records."""

    def write_batch(batch: DataFrame, marks: Marks) -> None:
        with cached(batch) as decoded:
            raw.append_batch(get_valid_rows(decoded, raw.layout.columns), marks)
            quarantine.append_batch(get_rejected_rows(decoded), marks)

    return start_batches(
        decode_for_caching(records),
        write_batch,
        [raw, quarantine],
        checkpoint,
        trigger_interval,
    )


def upsert_backlog(backlog: DataFrame, raw: Table, quarantine: Table) -> None:
    """Upsert a backlog of topic records into the raw table, keeping only the latest version of each report.

    Both the raw and quarantine tables are written by key, so the operation is idempotent.
    """
    with cached(decode_for_caching(backlog)) as decoded:
        quarantine.upsert(get_rejected_rows(decoded))
        compact(raw, get_valid_rows(decoded, raw.layout.columns))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of topic records with the record schema. Assumes the records are valid."""
    schema = ", ".join(
        f"{field.name} {field.stored_type}" for field in RECORD_FIELDS.values()
    )
    return (
        spark.read.schema(schema)
        .options(timeZone="UTC", allowNonNumericNumbers=False)
        .json(path)
    )


def export_records(reports: DataFrame, path: str) -> DataFrame:
    """Write `reports` to a new directory as JSON Lines, verify the round trip and return the lines.

    Verification compares row counts and an order-independent checksum, which avoids a join.
    """
    spark = reports.sparkSession
    metrics = (
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*RECORD_FIELDS).cast("decimal(28, 0)")).alias("digest"),
    )
    write_observation = Observation()
    reports.observe(write_observation, *metrics).select(record_payload()).write.text(
        path
    )
    read_metrics = read_records(spark, path).agg(*metrics).collect()[0].asDict()
    if read_metrics != write_observation.get:
        raise ExportMismatchError(
            f"{path}: wrote {write_observation.get}, read back {read_metrics}"
        )
    return spark.read.text(path).toDF("payload")
