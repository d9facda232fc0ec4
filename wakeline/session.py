"""Spark session helpers with settings tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of each column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stored tables and cached batches depend on these, so jobs set them on whichever session they run in.
_REQUIRED_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce cached plans; otherwise a small cached batch keeps as many partitions as the largest shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Limit Arrow batch size: several copies of each batch sent to Python are held outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("wakeline").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the settings these jobs need for performance. They do not affect correctness."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the same cluster, catalog and configuration as `spark`, plus any `settings` overrides."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings or {})).items():
        try:
            if inherited_settings.get(key) != value:
                session.conf.set(key, value)
        except AnalysisException as error:
            # A later `getOrCreate` adds its options to the session conf, even those a running application ignores.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG" or key in (
                settings or {}
            ):
                raise
    return session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
