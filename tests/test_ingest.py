"""Test ingestion from feed to topic to raw table. All payloads, including malformed ones, are synthetic."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NO_READINGS,
    make_arrow_table,
    at,
    frame_of,
    make_message_payload,
    make_record_payload,
    report,
    make_topic_record,
)
from tests.compare import assert_same_rows, run_sql
from wakeline.functions.geo import Box
from wakeline.ingest import feed, queries, topic
from wakeline.plans.chain import run_pipeline
from wakeline.schemas import FEED_SCHEMA, TOPIC_SCHEMA
from wakeline.sources.streams import (
    as_topic_records,
    file_stream,
    kafka_options,
    await_queries,
)
from wakeline.statements import prepend_definitions

NOW = at("2025-03-01 00:30")
VALID_REPORT = report("2710001", at("2025-02-28 23:59:59.000900"))


def make_feed_messages(*payloads: str | None, first_second: int = 0) -> list[dict]:
    return [
        {"received_at": NOW - timedelta(hours=1, seconds=-second), "payload": payload}
        for second, payload in enumerate(payloads, first_second)
    ]


def make_injection_payloads(valid_payload: str) -> list[str]:
    """Build JSON injection payloads that try to close an array or object a parser may wrap them in."""
    return [
        f'{valid_payload}],"whole":true}} junk',
        f'{valid_payload}],"x":[',
        f'{valid_payload}],"x":[1',
        f'],"documents":[{valid_payload}',
        f"{valid_payload},{{}}]}} junk",
    ]


def test_json_injection_payloads_are_rejected_as_malformed(spark):
    injection_df = frame_of(
        spark,
        make_feed_messages(
            *make_injection_payloads(make_message_payload(VALID_REPORT))
        ),
        FEED_SCHEMA,
    )
    assert [
        row.reason for row in feed.get_rejected_messages(injection_df).collect()
    ] == ["malformed"] * 5


def test_kafka_url_query_parameters_become_options():
    url = (
        "kafka://one:9092,two:9092/reports?kafka.group.id=loader&startingOffsets=latest"
    )
    options = kafka_options(url, reading=True)
    assert (
        options["kafka.bootstrap.servers"] == "one:9092,two:9092"
        and options["subscribe"] == "reports"
    )
    assert (
        options["kafka.group.id"] == "loader" and options["startingOffsets"] == "latest"
    )
    assert kafka_options("kafka://one:9092/reports?kafka.acks=all", reading=False) == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "reports",
        "kafka.acks": "all",
    }


def test_decode_returns_first_rejection_reason_and_first_invalid_field(spark):
    valid_payload = make_record_payload(VALID_REPORT)
    expected = {
        valid_payload: (None, None),
        f"  {make_record_payload(VALID_REPORT, extra={'sog': None})}\n": (None, None),
        make_record_payload(
            VALID_REPORT, latitude=41, true_heading=65535, user_id=""
        ): (None, None),
        make_record_payload(VALID_REPORT, produced_at="2024-02-29 00:00:00.000000"): (
            None,
            None,
        ),
        None: ("malformed", None),
        "": ("malformed", None),
        valid_payload[:-1]: ("malformed", None),
        f"[{valid_payload}]": ("malformed", None),
        **dict.fromkeys(make_injection_payloads(valid_payload), ("malformed", None)),
        f"{valid_payload}{valid_payload}": ("malformed", None),
        f'{valid_payload},"whole":true}}': ("malformed", None),
        f'{valid_payload},"other":1': ("malformed", None),
        valid_payload.replace('"', "'"): ("malformed", None),
        make_record_payload(VALID_REPORT, sog=float("nan")): ("malformed", None),
        "{}": ("incomplete", "message_id"),
        make_record_payload(VALID_REPORT, raim=None): ("incomplete", "raim"),
        make_record_payload(VALID_REPORT, without=["sog"], Sog=1.0): (
            "incomplete",
            "sog",
        ),
        make_record_payload(VALID_REPORT, without=["produced_at"], message_id="1"): (
            "incomplete",
            "produced_at",
        ),
        make_record_payload(VALID_REPORT, message_id=1.0): ("bad_value", "message_id"),
        make_record_payload(VALID_REPORT, user_id=2710001): ("bad_value", "user_id"),
        make_record_payload(VALID_REPORT, longitude="28.9", raim=1): (
            "bad_value",
            "longitude",
        ),
        make_record_payload(VALID_REPORT, longitude="Infinity"): (
            "bad_value",
            "longitude",
        ),
        make_record_payload(VALID_REPORT, timestamp=256): ("bad_value", "timestamp"),
        make_record_payload(VALID_REPORT, produced_at="2025-02-29 00:00:00.000000"): (
            "bad_value",
            "produced_at",
        ),
        make_record_payload(VALID_REPORT, produced_at="2025-02-28 24:00:00.000000"): (
            "bad_value",
            "produced_at",
        ),
        make_record_payload(VALID_REPORT, produced_at="2025-02-28 23:00:00.000"): (
            "bad_value",
            "produced_at",
        ),
    }
    records_df = frame_of(
        spark,
        [make_topic_record(0, NOW, payload) for payload in expected],
        TOPIC_SCHEMA,
    )
    assert {
        row.payload: (row.reason, row.field_name)
        for row in topic.decode_records(records_df).collect()
    } == expected


def test_other_message_types_are_neither_relayed_nor_rejected(spark):
    lowercase_payload = make_message_payload(VALID_REPORT).replace(
        '"MessageType": "PositionReport"', '"MessageType": "positionreport"'
    )
    messages_df = frame_of(
        spark,
        make_feed_messages(
            lowercase_payload, '{"MessageType": "SafetyBroadcast", "Message": 3}'
        ),
        FEED_SCHEMA,
    )
    assert feed.position_reports(messages_df).isEmpty()
    assert feed.get_rejected_messages(messages_df).isEmpty()


def test_area_filter_includes_boundaries_without_duplicating_overlaps(spark):
    positions = [(1.0, 1.0), (2.0, 3.0), (2.0, 3.000001), (3.0, 1.0)]
    rows = make_feed_messages(
        *(
            make_message_payload(VALID_REPORT, Latitude=latitude, Longitude=longitude)
            for latitude, longitude in positions
        )
    )
    filtered_df = feed.position_reports(
        frame_of(spark, rows, FEED_SCHEMA), [Box(0, 0, 2, 2), Box(2, 3, 1, 1)]
    )
    assert (
        sorted(map(tuple, filtered_df.select("latitude", "longitude").collect()))
        == positions[:2]
    )


def test_restarted_relay_publishes_each_report_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()

    def run_relay() -> None:
        stream = file_stream(spark, landing_dir, FEED_SCHEMA)
        await_queries(
            *feed.start_relay(
                stream,
                warehouse.topic,
                warehouse.feed_quarantine,
                warehouse.checkpoint("relay"),
            )
        )

    for batch_index in range(2):
        rows = make_feed_messages(
            make_message_payload(VALID_REPORT | NO_READINGS),
            "{cut off",
            first_second=10 * batch_index,
        )
        pq.write_table(
            make_arrow_table(rows, FEED_SCHEMA), landing_dir / f"{batch_index}.parquet"
        )
        run_relay()
    run_relay()

    published = sorted((line for (line,) in spark.read.text(warehouse.topic).collect()))
    timestamps = ("2025-02-28 23:30:00.000000", "2025-02-28 23:30:10.000000")
    expected = [
        json.loads(
            make_record_payload(VALID_REPORT | NO_READINGS, produced_at=timestamp)
        )
        for timestamp in timestamps
    ]
    assert [list(json.loads(line).items()) for line in published] == [
        list(record.items()) for record in expected
    ]
    assert [row.reason for row in warehouse.feed_quarantine.read().collect()] == [
        "malformed"
    ] * 2


def test_pipeline_resumes_from_checkpoint(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    for batch_index, speed in enumerate((7.5, 102.3)):
        rows = make_feed_messages(
            make_message_payload(
                VALID_REPORT, Sog=speed, NavigationalStatus=batch_index
            ),
            first_second=batch_index,
        )
        pq.write_table(
            make_arrow_table(rows, FEED_SCHEMA), landing_dir / f"{batch_index}.parquet"
        )
        run_pipeline(file_stream(spark, landing_dir, FEED_SCHEMA), warehouse, NOW)

    assert warehouse.raw.read().count() == 2
    latest = warehouse.last_position.read().first()
    assert (
        latest.user_id,
        latest.sog,
        latest.navigational_status,
        latest.total_messages,
    ) == ("2710001", 7.5, 1, 2)


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_df = spark.createDataFrame(
        [(7, 2, make_record_payload(VALID_REPORT).encode())],
        "offset long, partition int, value binary",
    )
    decoded_df = topic.decode_records(
        as_topic_records(kafka_df, VALID_REPORT["consumed_at"])
    )
    assert tuple(decoded_df.select("record_offset", "topic_partition").first()) == (
        7,
        2,
    )
    assert_same_rows(topic.get_valid_rows(decoded_df), frame_of(spark, [VALID_REPORT]))


def test_upsert_backlog_is_idempotent(spark, warehouse):
    warehouse.raw.append(
        frame_of(
            spark, [VALID_REPORT, VALID_REPORT, report("other", at("2024-01-31 12:00"))]
        )
    )
    backlog = [
        make_topic_record(0, NOW, make_record_payload(VALID_REPORT, sog=3.5)),
        make_topic_record(1, NOW, "{cut off"),
    ]
    for _ in range(2):
        topic.upsert_backlog(
            frame_of(spark, backlog, TOPIC_SCHEMA),
            warehouse.raw,
            warehouse.topic_quarantine,
        )
        assert sorted(row.sog for row in warehouse.raw.read().collect()) == [3.5, 10.0]
        assert warehouse.topic_quarantine.read().count() == 1


def test_exported_records_round_trip_exactly(spark, odd_dir):
    exported = queries.topic_replay_export(spark, odd_dir).toArrow().to_pylist()
    reports = run_sql(
        odd_dir,
        prepend_definitions(
            "-- uses: reports\nSELECT * EXCLUDE (consumed_at) FROM reports"
        ),
    )
    decoded = []
    for row in exported:
        record = json.loads(row["payload"])
        assert list(record) == list(topic.RECORD_FIELDS)
        assert record["user_id"] == row["user_id"]
        assert (
            record["produced_at"]
            == row["produced_text"]
            == row["produced_at"].strftime("%Y-%m-%d %H:%M:%S.%f")
        )
        decoded.append(
            record | {"produced_at": row["produced_at"].replace(tzinfo=None)}
        )
    assert_same_rows(reports.from_pylist(decoded, reports.schema), reports)


def test_export_raises_on_undecodable_records(spark, tmp_path):
    reports_df = frame_of(spark, [VALID_REPORT]).withColumn(
        "sog", F.lit(float("nan")).cast("float")
    )
    with pytest.raises(topic.ExportMismatchError):
        topic.export_records(reports_df, str(tmp_path / "export"))
