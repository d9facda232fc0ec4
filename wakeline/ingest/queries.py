"""Predefined ingestion queries. Each takes a SparkSession and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.defaults import AS_OF
from wakeline.ingest import feed, filters, ledger, profile, topic
from wakeline.plans import dashboard
from wakeline.plans.chain import run_pipeline
from wakeline.plans.history import with_month
from wakeline.plans.staging import get_latest_versions
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import REPORT_FIELDS
from wakeline.sources.inputs import read_input, read_raw
from wakeline.sources.streams import input_stream, topic_stream, await_queries


def feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay position reports in `HOME_AREA` to a topic directory and return the published records."""
    warehouse = Warehouse.temporary(spark)
    messages = input_stream(spark, data_dir, "feed_messages")
    await_queries(
        *feed.start_relay(
            messages,
            warehouse.topic,
            warehouse.feed_quarantine,
            warehouse.checkpoint("relay"),
        )
    )
    fields = [
        f"{field.name} {field.stored_type.replace('float', 'double')}"
        for field in REPORT_FIELDS
    ]
    return spark.read.schema(", ".join([*fields, "produced_at string"])).json(
        warehouse.topic
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed messages and return them with their rejection reason."""
    quarantine = Warehouse.temporary(spark).feed_quarantine
    quarantine.append(
        feed.get_rejected_messages(read_input(spark, data_dir, "feed_messages"))
    )
    return quarantine.read()


def topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new raw table and return the table."""
    warehouse = Warehouse.temporary(spark)
    records = input_stream(spark, data_dir, "topic_records")
    await_queries(
        topic.start_ingest(
            records,
            warehouse.raw,
            warehouse.topic_quarantine,
            warehouse.checkpoint("ingest"),
        )
    )
    return with_month(warehouse.raw)


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic records and return their partition, offset and error details."""
    quarantine = Warehouse.temporary(spark).topic_quarantine
    quarantine.append(
        topic.get_rejected_rows(
            topic.decode_records(read_input(spark, data_dir, "topic_records"))
        )
    )
    return quarantine.read().drop("payload")


def topic_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic backlog into the raw history table and return the table, with one row per report."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append(read_raw(spark, data_dir))
    topic.upsert_backlog(
        read_input(spark, data_dir, "topic_records"),
        warehouse.raw,
        warehouse.topic_quarantine,
    )
    return with_month(warehouse.raw)


def topic_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest version of each report as a topic record, verify the export and return the records."""
    lines = topic.export_records(
        get_latest_versions(read_raw(spark, data_dir)), Warehouse.temporary(spark).topic
    )
    keyed_records = lines.select(
        "payload",
        F.json_tuple("payload", "user_id", "produced_at").alias(
            "user_id", "produced_text"
        ),
    )
    produced_at = (
        F.concat("produced_text", F.lit("Z")).cast("timestamp").alias("produced_at")
    )
    return keyed_records.select("user_id", produced_at, "produced_text", "payload")


def subscription_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows inside any subscription bounding box."""
    positions = read_raw(spark, data_dir).select(
        "user_id", "produced_at", "consumed_at", "latitude", "longitude"
    )
    return filters.filter_by_subscriptions(
        positions, read_input(spark, data_dir, "subscription_boxes")
    )


def feed_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports that the feed resent within two seconds, keeping the earliest."""
    deduplicated = filters.deduplicate_reports(
        get_latest_versions(read_raw(spark, data_dir))
    )
    return deduplicated.select(
        "user_id", "produced_at", "latitude", "longitude", "repeats"
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on the feed and return the dashboard row for each vessel."""
    warehouse = Warehouse.temporary(spark)
    run_pipeline(input_stream(spark, data_dir, "feed_messages"), warehouse, AS_OF)
    return dashboard.fleet_board(
        warehouse.last_position.read(), warehouse.activity.read(), AS_OF
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through a numbered topic into the raw table and return each message's outcome."""
    warehouse = Warehouse.temporary(spark)
    messages = input_stream(spark, data_dir, "feed_messages")
    await_queries(
        ledger.start_audited_relay(
            messages, warehouse, warehouse.checkpoint("accounted-relay")
        )
    )
    records = topic_stream(spark, warehouse.topic)
    await_queries(
        topic.start_ingest(
            records,
            warehouse.raw,
            warehouse.topic_quarantine,
            warehouse.checkpoint("ingest"),
        )
    )
    return ledger.reconcile(warehouse)


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed JSON types and counts for every field of every feed message type."""
    return profile.profile_schema(read_input(spark, data_dir, "feed_messages"))
