"""Tests for ingest monitoring: the feed ledger, schema profiling and data quality checks. All payloads are synthetic."""

import json
from collections import Counter, defaultdict
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    at,
    frame_of,
    make_message_payload,
    minutes,
    make_record_payload,
    report,
    make_topic_record,
)
from tests.compare import assert_same_rows, run_sql
from tests.test_streaming import CrashingWarehouse
from wakeline.ingest import ledger, profile
from wakeline.ingest.queries import feed_reconciliation
from wakeline.ingest.topic import start_ingest
from wakeline.plans.history import compact
from wakeline.plans.warehouse import Warehouse
from wakeline.quality import monitor
from wakeline.quality.checks import run_source_tests
from wakeline.schemas import FEED_SCHEMA, TOPIC_SCHEMA
from wakeline.sources.inputs import read_input
from wakeline.sources.streams import file_stream, replay, topic_stream, await_queries
from wakeline.statements import prepend_definitions

NOON = at("2025-02-28 12:00")
OUTCOMES_SQL = """
-- uses: feed_verdicts
SELECT received_at, payload,
       CASE WHEN reason IN ('malformed', 'no_type') THEN 'unreadable' WHEN NOT is_report THEN 'other_type'
            WHEN reason IS NOT NULL THEN 'faulty'
            WHEN try_cast(document ->> '$.Message.PositionReport.Latitude' AS DOUBLE) BETWEEN 40.87 AND 41.11
             AND try_cast(document ->> '$.Message.PositionReport.Longitude' AS DOUBLE) BETWEEN 28.69 AND 29.14
            THEN 'stored' ELSE 'outside_area' END AS outcome
FROM feed_verdicts
"""


def assert_ledger_reconciles(ledger_df, data_dir: str) -> None:
    assert_same_rows(
        ledger_df.select("received_at", "payload", "outcome"),
        run_sql(data_dir, prepend_definitions(OUTCOMES_SQL)),
    )
    offsets_by_partition = defaultdict(list)
    for entry in ledger_df.collect():
        if entry.outcome == "stored":
            assert entry.user_id == str(
                json.loads(entry.payload)["Message"]["PositionReport"]["UserID"]
            )
            offsets_by_partition[entry.topic_partition].append(entry.record_offset)
        else:
            assert entry[3:] == (None, None, None)
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "empty_dir"])
def test_reconciliation_accounts_for_every_message(request, spark, inputs):
    data_dir = request.getfixturevalue(inputs)
    assert_ledger_reconciles(feed_reconciliation(spark, data_dir), data_dir)


def test_offsets_are_preserved_after_crash_between_ledger_and_topic_writes(
    spark, warehouse, odd_dir
):
    crash_schedule = iter((False, True, False))
    pre_crash_entries = []

    def start_relay(stream, checkpoint):
        if next(crash_schedule):
            with pytest.raises(StreamingQueryException, match="made to fail"):
                await_queries(
                    ledger.start_audited_relay(
                        stream, CrashingWarehouse(spark, warehouse.path, 1), checkpoint
                    )
                )
            pre_crash_entries.extend(
                warehouse.table(ledger.FEED_LEDGER)
                .read()
                .dropna()
                .drop("outcome")
                .collect()
            )
        return ledger.start_audited_relay(
            stream, Warehouse(spark, warehouse.path), checkpoint, partitions=3
        )

    replay(
        read_input(spark, odd_dir, "feed_messages").repartition(3),
        start_relay,
        "received_at",
        deliveries=3,
    )
    assert ledger.reconcile(warehouse).filter("outcome = 'stored'").isEmpty()
    records = topic_stream(spark, warehouse.topic)
    await_queries(
        start_ingest(
            records,
            warehouse.raw,
            warehouse.topic_quarantine,
            warehouse.checkpoint("ingest"),
        )
    )

    assert_ledger_reconciles(ledger.reconcile(warehouse), odd_dir)
    stored_entries = ledger.reconcile(warehouse).dropna().drop("outcome").collect()
    assert (
        pre_crash_entries
        and set(pre_crash_entries) < set(stored_entries)
        and warehouse.raw.read().count() == len(stored_entries)
    )
    user_id_by_offset = {
        entry.record_offset: entry.user_id
        for entry in stored_entries
        if entry.topic_partition == 1
    }
    for start_offset, count in (
        (0, 10**6),
        (len(user_id_by_offset) // 2, 1),
        (len(user_id_by_offset), 1),
    ):
        records = warehouse.numbered_topic.read(1, start_offset, count).collect()
        actual = {
            record.record_offset: json.loads(record.payload)["user_id"]
            for record in records
        }
        assert actual == {
            offset: user_id
            for offset, user_id in user_id_by_offset.items()
            if start_offset <= offset < start_offset + count
        }
    compact(warehouse.raw)
    assert warehouse.raw.read().filter(F.col("record_offset").isNull()).isEmpty()


def iter_json_paths(value, path: str | None = None):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    if path is not None:
        yield path, json_types.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from iter_json_paths(member, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_paths(element, f"{path}[]")


def test_schema_profile_matches_python_json_parser(spark, odd_rows):
    payloads = [
        '{"a": {"gone": 1}, "a": [1, "2", null, [true, {"b": -1.5e+3}], {"b": 2}, {"b": {}}], "": {"": []}}',
        r'{"a.b": 1, "a": {"b": 2}, "A\"1: ": "x\\", "-7 é" : "\": 3", "MessageType": "x", "MessageType": "é"}',
        json.dumps(
            {
                "MessageType": "",
                "huge": 10**60,
                "long": 'say "9" \\' * 50_000,
                "many": [0.5] * 20_000,
            }
        ),
        '{"a":' * 7 + "0" + "}" * 7,
        '{"a": 1} {"b": 2}',
        make_message_payload(report("1", NOON), Spare=0, Sog="fast"),
    ]
    rows = odd_rows["feed_messages"] + [
        {"received_at": NOON, "payload": payload} for payload in payloads * 2
    ]
    timestamps_by_field = defaultdict(list)
    message_counts = Counter()
    for row in rows:
        with suppress(ValueError):
            if isinstance(message := json.loads(row["payload"] or ""), dict):
                message_type = (
                    message["MessageType"]
                    if isinstance(message.get("MessageType"), str)
                    else ""
                )
                message_counts[message_type] += 1
                for observed in set(iter_json_paths(message)):
                    timestamps_by_field[message_type, *observed].append(
                        row["received_at"]
                    )

    observed = (
        profile.with_findings(
            profile.profile_schema(frame_of(spark, rows, FEED_SCHEMA))
        )
        .toArrow()
        .to_pylist()
    )
    expected = [
        (
            *key,
            len(timestamps),
            message_counts[key[0]],
            min(timestamps),
            max(timestamps),
        )
        for key, timestamps in timestamps_by_field.items()
    ]
    assert sorted(tuple(row.values())[:7] for row in observed) == sorted(expected)
    findings = {
        (row["key_path"].rpartition(".")[2], row["json_type"], row["finding"])
        for row in observed
    }
    assert {("Spare", "number", "dropped"), ("Sog", "string", "mistyped")} < findings
    assert ("Sog", "number", "not_always_sent") in findings


def test_ingest_checks_run_per_micro_batch_and_totals_reconcile_after_restart(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    checkpoint = warehouse.checkpoint("ingest")
    landing_dir.mkdir()
    valid_report = report("1", NOON)
    batches = [
        [
            make_record_payload(valid_report),
            make_record_payload(valid_report, message_id=18),
            make_record_payload(valid_report, message_id=300),
            "{cut off",
        ],
        [
            make_record_payload(valid_report, without=["sog"], navigational_status=16),
            make_record_payload(valid_report, message_id="7"),
        ],
        [None],
        [
            make_record_payload(
                valid_report, navigational_status=99, special_manoeuvre_indicator=3
            ),
            make_record_payload(valid_report, message_id=0),
        ],
    ]

    def run_ingest(target: Warehouse):
        query = monitor.start_tested_ingest(
            file_stream(spark, landing_dir, TOPIC_SCHEMA), target, checkpoint
        )
        await_queries(query)
        return query.recentProgress[0]

    for batch_no, payloads in enumerate(batches):
        records = [
            make_topic_record(offset, NOON + minutes(25 * batch_no), payload)
            for offset, payload in enumerate(payloads)
        ]
        pq.write_table(
            make_arrow_table(records, TOPIC_SCHEMA), landing_dir / f"{batch_no}.parquet"
        )
        if batch_no == 3:
            with pytest.raises(StreamingQueryException, match="made to fail"):
                run_ingest(CrashingWarehouse(spark, warehouse.path, 1))
        progress = run_ingest(warehouse)
        assert progress.numInputRows == len(payloads)
        if batch_no == 1:
            expected_failures = {
                ("not_null", "sog"): 1,
                ("accepted_values", "navigational_status"): 1,
            }
            assert monitor.failed_tests(progress) == expected_failures

    history = warehouse.table(monitor.INGEST_TESTS).read()
    message_id_checks = history.filter(
        "test_name = 'accepted_values' AND column_name = 'message_id'"
    )
    counts = message_id_checks.select(
        "batch_no", "checked_rows", "failing_rows", "stored_failing_rows"
    )
    assert sorted(map(tuple, counts.collect())) == [
        (0, 3, 2, 1),
        (1, 2, 0, 0),
        (3, 2, 1, 1),
    ]
    stored_failures = history.groupBy("test_name", "column_name").agg(
        F.sum("stored_failing_rows").alias("failing_rows")
    )
    assert_same_rows(
        stored_failures,
        run_source_tests(warehouse.raw.read()).select(stored_failures.columns),
    )
