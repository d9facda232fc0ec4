"""End-to-end CLI tests, from feed files to dashboard queries, using synthetic messages."""

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.builders import (
    make_arrow_table,
    at,
    make_message_payload,
    minutes,
    make_record_payload,
    report,
)
from tests.compare import assert_same_rows
from wakeline.catalogue import QUERIES
from wakeline.cli import main
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import RAW_SCHEMA
from wakeline.streaming import alerts, coverage, tables

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_feed_to_dashboard_and_expiry(tmp_path, capsys):
    feed = tmp_path / "feed"
    warehouse = str(tmp_path / "warehouse")
    feed.mkdir()
    reports = [
        report("1", at("2025-03-01 00:10"), latitude=1.0),
        report("2", at("2025-03-01 00:20"), latitude=50.0),
    ]
    lines = [
        json.dumps(
            {
                "received_at": row["produced_at"].isoformat(),
                "payload": make_message_payload(row),
            }
        )
        for row in reports
    ]
    (feed / "part.json").write_text("\n".join(lines * 2))

    assert (
        main(
            [
                "relay",
                str(feed),
                warehouse,
                "--feed-format",
                "json",
                "--area",
                "-2",
                "0",
                "2",
                "30",
            ]
        )
        == 0
    )
    assert main(["ingest", warehouse]) == 0
    assert main(["compact", warehouse]) == 0
    assert main(["refresh", warehouse, "--as-of", "2025-03-01T00:30"]) == 0
    assert main(["test", warehouse]) == 0

    def run_and_read_rows(*command: str) -> list[dict]:
        output = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        assert main([*command, "--output", str(output)]) == 0
        return pq.read_table(output).to_pylist()

    assert [row["ship_id"] for row in run_and_read_rows("map", warehouse)] == ["1"]
    assert [
        row["vessel_cnt"]
        for row in run_and_read_rows(
            "status", warehouse, "--as-of", "2025-03-01T03:30+03:00"
        )
    ] == [1]
    assert run_and_read_rows(
        "sql", warehouse, "SELECT messages_count FROM vessel_activity"
    ) == [{"messages_count": 1}]
    assert run_and_read_rows("health", warehouse)[0]["stored_rows"] == 1

    assert main(["expire", warehouse, "--as-of", "2026-03-02"]) == 0
    assert run_and_read_rows("health", warehouse)[0]["stored_rows"] == 0
    capsys.readouterr()
    assert main(["unused", warehouse]) == 0
    assert "stg_position_reports" in capsys.readouterr().out


def test_streaming_jobs_consume_topic(tmp_path, odd_dir):
    topic = tmp_path / "topic"
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "result")
    topic.mkdir()
    for minute, status in enumerate((0, 6)):
        row = report(
            "1", at("2025-03-01 00:10") + minutes(minute), navigational_status=status
        )
        (topic / f"{minute}.json").write_text(f"{make_record_payload(row)}\n{{cut off")
        assert main(["watch", "status-changes", warehouse, "--topic", str(topic)]) == 0
    zones = f"{odd_dir}/sea_zones.parquet"
    assert (
        main(
            ["watch", "zone-alerts", warehouse, "--topic", str(topic), "--zones", zones]
        )
        == 0
    )

    statement = "SELECT zone_id, new_status, distress FROM zone_alerts JOIN status_changes USING (user_id)"
    assert main(["sql", warehouse, statement, "--output", output]) == 0
    assert pq.read_table(output).to_pylist() == [
        {"zone_id": 1, "new_status": 6, "distress": True}
    ]


def test_backlog_catch_up_matches_incremental_runs(spark: SparkSession, tmp_path):
    readers_by_job = {
        "close-approaches": lambda warehouse: warehouse.table(
            alerts.CLOSE_APPROACHES
        ).read(),
        "closed-hours": lambda warehouse: warehouse.table(tables.CLOSED_HOURS).read(),
        "sessions": coverage.read_sessions,
        "status-changes": lambda warehouse: warehouse.table(
            alerts.STATUS_CHANGES
        ).read(),
        "traffic": lambda warehouse: warehouse.table(coverage.SLIDING_TRAFFIC).read(),
    }
    topic = tmp_path / "topic"
    topic.mkdir()

    def run_all_jobs(warehouse_name: str) -> None:
        def run_job(job: str) -> int:
            return main(
                ["watch", job, str(tmp_path / warehouse_name), "--topic", str(topic)]
            )

        with ThreadPoolExecutor(len(readers_by_job)) as pool:
            assert not any(pool.map(run_job, readers_by_job))

    for batch_index, produced_at in enumerate(
        (at("2025-03-01 00:10"), at("2025-03-01 03:10"))
    ):
        batch_file = topic / f"{batch_index}.json"
        batch_file.write_text(
            "\n".join(
                make_record_payload(
                    report(user_id, produced_at, navigational_status=batch_index)
                )
                for user_id in "12"
            )
        )
        os.utime(batch_file, (produced_at.timestamp() + 2,) * 2)
        run_all_jobs("running")
    run_all_jobs("stopped")
    for read_output in readers_by_job.values():
        catch_up_df = read_output(Warehouse(spark, tmp_path / "stopped"))
        assert not catch_up_df.isEmpty()
        assert_same_rows(
            catch_up_df, read_output(Warehouse(spark, tmp_path / "running"))
        )


def test_failed_data_test_returns_nonzero_exit_code(tmp_path):
    history = tmp_path / "history.parquet"
    warehouse = str(tmp_path / "warehouse")
    pq.write_table(
        make_arrow_table(
            [report("1", at("2025-03-01 00:10"), message_id=18)], RAW_SCHEMA
        ),
        history,
    )
    assert main(["load", str(history), warehouse]) == 0
    assert main(["test", warehouse]) == 1


def test_lists_and_runs_builtin_queries(sample_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["query", "ingest_health_check", sample_dir]) == 0
    assert "stored_rows" in capsys.readouterr().out


def test_end_to_end_with_accounted_relay_and_publish(spark, tmp_path):
    feed = tmp_path / "feed"
    warehouse = str(tmp_path / "warehouse")
    feed.mkdir()
    reports = [
        report("1", at("2025-03-01 00:10"), message_id=18),
        report("2", at("2025-03-01 00:20"), latitude=50.0),
    ]
    lines = [
        json.dumps(
            {
                "received_at": row["produced_at"].isoformat(),
                "payload": make_message_payload(row),
            }
        )
        for row in reports
    ]
    (feed / "part.json").write_text("\n".join(lines))

    def run_and_read_column(name: str, *command: str) -> list:
        output = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        assert main([*command, "--output", str(output)]) == 0
        return sorted(pq.read_table(output)[name].to_pylist())

    assert main(["accounted-relay", str(feed), warehouse, "--feed-format", "json"]) == 0
    for command in (
        ["ingest", "--test"],
        ["refresh"],
        ["bucket", "--buckets", "2"],
        ["watch", "live-map"],
    ):
        assert main([*command, warehouse]) == 0
    assert main(["model", warehouse, "hourly_statuses"]) == 0
    assert main(["publish", warehouse, "from_the_command_line"]) == 0

    assert run_and_read_column("outcome", "reconcile", warehouse) == [
        "outside_area",
        "stored",
    ]
    assert (
        json.loads(run_and_read_column("payload", "record", warehouse, "0", "0")[0])[
            "user_id"
        ]
        == "1"
    )
    assert "MetaData" in run_and_read_column(
        "key_path", "profile", str(feed), "--feed-format", "json"
    )
    assert run_and_read_column("passes_tests", "inventory", warehouse) == [False]
    assert (
        run_and_read_column("user_id", "track", warehouse, "1", "2")
        == run_and_read_column("ship_id", "map", warehouse, "--live")
        == ["1"]
    )
    table_names = (
        "hourly_statuses",
        "vessel_history",
        "ingest_tests",
        "feed_ledger",
        "zone_alerts",
    )
    assert [
        spark.table(f"from_the_command_line.{name}").count() for name in table_names
    ] == [1, 1, 18, 2, 0]
