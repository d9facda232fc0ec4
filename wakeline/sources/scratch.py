"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wakeline.session import apply_required_settings
from wakeline.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="wakeline-")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    checkpoint_folder = Folder(spark, get_checkpoint_folder(spark))
    name = checkpoint_folder.reserve(prefix)
    checkpoint_folder.create_until_exit(name)
    return checkpoint_folder / name


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating lineage and avoiding recomputation."""
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession, 'rows')}/data", compression
    )


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    checkpoint_folder = Folder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession)
    )
    name = checkpoint_folder.reserve("rows")
    try:
        yield _write_and_read_back(rows, checkpoint_folder / name, compression)
    finally:
        checkpoint_folder.discard(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions. Lineage is preserved, so data can be recomputed after executor loss."""
    if rows.is_cached:
        yield rows
        return
    apply_required_settings(rows.sparkSession)
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None
) -> DataFrame:
    apply_required_settings(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
