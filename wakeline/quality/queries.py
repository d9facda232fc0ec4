"""Predefined data quality queries. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.staging import stage
from wakeline.plans.warehouse import Warehouse
from wakeline.quality import audits, checks, dictionary, footers, health, sketches
from wakeline.sources.inputs import read_input, read_raw


def source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18 source tests on the raw table. Use `checks.all_passed` for an overall pass/fail result."""
    return checks.run_source_tests(read_raw(spark, data_dir))


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with column descriptions; return each column's meaning, unit, sentinel value and range."""
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append(read_raw(spark, data_dir))
    return dictionary.describe_raw(warehouse)


def accepted_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in the raw table that fail the accepted-values check."""
    return checks.summarize_invalid_codes(read_raw(spark, data_dir))


def topic_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per field in the topic records."""
    return checks.missing_record_fields(read_input(spark, data_dir, "topic_records"))


def coordinate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reports into valid and quarantine tables by coordinate validity; return the quarantined rows."""
    warehouse = Warehouse.temporary(spark)
    quarantine = warehouse.table(checks.POSITION_QUARANTINE)
    checks.split_by_position(
        stage(read_raw(spark, data_dir)),
        warehouse.table(checks.VALID_REPORTS),
        quarantine,
    )
    return quarantine.read().select(
        "user_id", "produced_at", "latitude", "longitude", "reason"
    )


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vessel's transponder sends not-available codes."""
    sensor_columns = (
        "latitude",
        "longitude",
        "sog",
        "cog",
        "true_heading",
        "rate_of_turn",
        "utc_second",
    )
    return checks.sensor_profile(stage(read_raw(spark, data_dir), *sensor_columns))


def ingest_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and freshness of the raw table."""
    return health.table_health(read_raw(spark, data_dir))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ingest lag from producer to table."""
    return health.hourly_lag(stage(read_raw(spark, data_dir), "lag_ms"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting reports per day."""
    return health.daily_redeliveries(read_raw(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic offset ranges that the consumer never received."""
    return health.find_offset_gaps(read_input(spark, data_dir, "topic_records"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods longer than five minutes with no data from the producer."""
    return health.find_outages(read_raw(spark, data_dir))


def missed_reports_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving reports that the logged staging runs never processed."""
    return audits.find_missed_reports(
        read_raw(spark, data_dir), read_input(spark, data_dir, "refresh_runs")
    )


def stale_activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh status of each hour in the activity table after the logged runs."""
    return audits.find_stale_hours(
        read_raw(spark, data_dir), read_input(spark, data_dir, "refresh_runs")
    )


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a sketch per grid cell and day; merge them to estimate daily, monthly and all-time distinct vessels."""
    sketch_table = Warehouse.temporary(spark).table(sketches.VESSEL_SKETCHES)
    sketch_table.upsert(sketches.daily_vessel_sketches(read_raw(spark, data_dir)))
    return sketches.vessels_by_period(sketch_table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingest lag percentiles, per day and overall."""
    return sketches.lag_percentiles(read_raw(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel IDs estimated to send a disproportionate share of each month's reports."""
    return sketches.find_heavy_hitters(read_raw(spark, data_dir))


def footer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table; return daily row counts, null counts and code ranges using only Parquet footers."""
    raw_table = Warehouse.temporary(spark).raw
    raw_table.append(read_raw(spark, data_dir))
    return footers.daily_inventory(raw_table)
