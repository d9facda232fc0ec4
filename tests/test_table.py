"""Tests that table writes are atomic and that writers delete only their own files."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import NO_READINGS, at, frame_of, minutes, report
from wakeline.plans.warehouse import RAW, Warehouse
from wakeline.quality.queries import column_dictionary
from wakeline.sources import scratch
from wakeline.sources.files import Folder
from wakeline.sources.table import PIECES_PER_DAY, ConcurrentModificationError, Table

JANUARY = report("1", at("2024-01-31 23:59:59.999999"), sog=1.0)
FEBRUARY = report("1", at("2024-02-01 00:00"), sog=2.0)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, tmp_path / "raw", RAW)
    table.append(frame_of(spark, [JANUARY, FEBRUARY]))
    return table


def read_speeds(table: Table, **time_range) -> list[float]:
    return sorted(row.sog for row in table.read(**time_range).collect())


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.layout)


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, tmp_path / "absent", RAW)
    assert not table.exists() and table.high_water_mark() is None
    assert table.read().columns == RAW.columns and table.read().isEmpty()


def test_time_range_read_prunes_partitions(table):
    assert table.days() == [date(2024, 1, 31), date(2024, 2, 1)]
    assert read_speeds(table, since=at("2024-02-01 00:00")) == [2.0]
    assert read_speeds(table, until=at("2024-02-01 00:00")) == [1.0]
    assert all(
        "/yyyymm=202402/" in path
        for path in table.read(since=at("2024-02-01 00:00")).inputFiles()
    )
    assert table.high_water_mark() == FEBRUARY["produced_at"]


def test_files_are_sorted_by_vessel_and_microsecond_timestamp(spark, tmp_path):
    rows = [
        report(str(n % 7), at("2024-02-01 12:00") - minutes(n / 7)) for n in range(200)
    ]
    Table(spark, tmp_path, RAW).append(frame_of(spark, rows))
    arrow_tables = [
        pq.ParquetFile(path).read(["user_id", "produced_at"])
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, arrow_tables)) == len(rows)
    for arrow_table in arrow_tables:
        assert arrow_table.schema.field("produced_at").type == pa.timestamp("us", "UTC")
        assert arrow_table == arrow_table.sort_by(
            [("user_id", "ascending"), ("produced_at", "ascending")]
        )


def test_upsert_rewrites_only_folders_with_updated_keys(spark, table):
    january_files = table.read_days([date(2024, 1, 31)]).inputFiles()
    late_report = report("2", at("2024-01-31 08:00"), sog=3.0)
    table.upsert(frame_of(spark, [FEBRUARY | {"sog": 4.0}, late_report]))
    assert read_speeds(table) == [1.0, 3.0, 4.0]
    assert set(january_files) < set(table.read().inputFiles())


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            table.read().withColumn(
                "sog",
                F.when(F.col("sog") < 2, 9.0).otherwise(F.raise_error("made to fail")),
            )
        )
    assert read_speeds(reopen_table(table)) == [1.0, 2.0]


def test_write_can_be_retried_after_failed_commit(table, monkeypatch):
    doubled_df = table.read().withColumn("sog", F.col("sog") * 2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", lambda *_: False)
        table.replace(doubled_df)
    assert read_speeds(reopen_table(table)) == [1.0, 2.0]
    reopen_table(table).replace(doubled_df)
    assert read_speeds(table) == [2.0, 4.0]


def test_append_with_batch_id_is_idempotent(spark, table):
    for batch_id in (0, 0, 1, 0):
        reopen_table(table).append(
            frame_of(spark, [FEBRUARY | {"sog": 5.0 + batch_id}]), {"stream": batch_id}
        )
    assert read_speeds(table) == [1.0, 2.0, 5.0, 6.0]


def test_rewrite_preserves_concurrently_appended_rows(spark, table):
    def transform_with_concurrent_append(df):
        reopen_table(table).append(frame_of(spark, [FEBRUARY | {"sog": 7.0}]))
        return df.withColumn("sog", F.lit(0.0))

    table.rewrite([date(2024, 2, 1)], transform_with_concurrent_append)
    assert read_speeds(table) == [0.0, 1.0, 7.0]


def test_conflicting_rewrite_raises_concurrent_modification_error(table):
    def transform_with_concurrent_rewrite(df):
        reopen_table(table).rewrite(
            table.days(), lambda other_df: other_df.withColumn("sog", F.lit(8.0))
        )
        return df

    with pytest.raises(ConcurrentModificationError):
        table.rewrite(table.days(), transform_with_concurrent_rewrite)
    assert read_speeds(table) == [8.0, 8.0]


def test_writer_deletes_only_its_own_folders(table, tmp_path):
    other_writer = reopen_table(table)
    other_writer.drop([date(2024, 1, 31)])
    other_writer.sweep()
    table.drop([date(2024, 2, 1)])
    table.sweep()
    assert table.read().isEmpty()
    assert [Path(folder).name for folder in other_writer.unused_folders()] == [
        "day=2024-01-31"
    ]
    with pytest.raises(PermissionError):
        Folder(table.spark, tmp_path).discard("raw")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_single_row_upsert_rewrites_one_file(spark, tmp_path):
    rows = [
        report(str(n), at("2024-02-01 12:00") + minutes(n), sog=1.0) for n in range(40)
    ]
    table = Table(spark, tmp_path, RAW)
    table.append_batch(frame_of(spark, rows).repartition(2))
    for row in (rows[7], rows[8], rows[9]):
        files_before = set(table.read().inputFiles())
        table.upsert(frame_of(spark, [row | {"sog": 2.0}]))
        assert (
            len(files_before) == 2
            and len(files_before - set(table.read().inputFiles())) == 1
        )
    assert table.unused_folders()
    table.sweep()
    assert (
        read_speeds(reopen_table(table)) == [1.0] * 37 + [2.0] * 3
        and not table.unused_folders()
    )


def test_compaction_merges_appends_into_one_folder_per_day(spark, tmp_path):
    table = Table(spark, tmp_path, RAW)
    batch_df = frame_of(spark, [JANUARY, FEBRUARY]).coalesce(1)
    for _ in range(50):
        table.append_batch(batch_df)
        table.tidy()
        assert table.writes() <= PIECES_PER_DAY
    reopen_table(table).fold()
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert read_speeds(table) == [1.0] * 50 + [2.0] * 50


def test_only_one_concurrent_writer_commits_a_version(spark, tmp_path, monkeypatch):
    # Simulate a race in which neither writer's existence check sees the other's file.
    monkeypatch.setattr(Folder, "exists", lambda *_: False)
    assert [
        Folder(spark, tmp_path).publish_text("1.json", text)
        for text in ("first", "second")
    ] == [True, False]
    assert (tmp_path / "1.json").read_text() == "first"


def test_open_reader_sees_new_commits_and_column_comments(spark, warehouse):
    reader = Warehouse(spark.newSession(), warehouse.path)
    for count, row in enumerate((JANUARY, FEBRUARY), 1):
        warehouse.raw.append(frame_of(spark, [row]))
        assert reader.sql("SELECT count(*) FROM position_reports").first()[0] == count
        comments = {
            row.col_name: row.comment
            for row in reader.sql("DESCRIBE position_reports").collect()
        }
        assert "knots" in comments["sog"] and "102.3" in comments["sog"]
        assert all(comments[name] for name in RAW.columns)


@pytest.mark.parametrize(
    "rows", [[], [JANUARY, JANUARY, FEBRUARY | NO_READINGS | {"latitude": 95.0}]]
)
def test_column_dictionary_counts_sentinels_and_excludes_them_from_min_max(
    spark, tables, rows
):
    entries = {
        row.column_name: row
        for row in column_dictionary(spark, tables(position_reports=rows)).collect()
    }
    assert [entries[name].column_no for name in RAW.columns] == list(range(1, 16))
    assert all(entry.description for entry in entries.values())
    assert entries["sog"][3:] == (
        "knots",
        102.3,
        *((1, 1.0, 1.0) if rows else (0, None, None)),
    )
    assert entries["latitude"][3:] == (
        "degrees",
        91.0,
        *((0, 41.0, 95.0) if rows else (0, None, None)),
    )
    assert entries["raim"][3:] == (None, None, 0, None, None)
