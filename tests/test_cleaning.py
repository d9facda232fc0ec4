"""Check outlier filtering, track simplification and shared-ID splitting against reference code and ground truth."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, islice, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    KNOT,
    at,
    make_fix,
    metres,
    minutes,
    destination_point,
    make_passage_reports,
    generate_shuttle_reports,
)
from tests.compare import assert_same_rows, to_normalized_pandas, run_sql
from tests.odd_tables import SHARED_ID
from wakeline.analytics import cleaning, queries
from wakeline.plans.staging import fixes
from wakeline.sources.inputs import read_raw
from wakeline.statements import prepend_definitions

MAX_GAP = minutes(30)
ORDERED_FIXES_SQL = (
    "-- uses: fixes\nSELECT user_id, produced_at, latitude, longitude FROM fixes"
)


def read_sorted_fixes(data_dir: str) -> list[tuple]:
    """Return all fixes as sorted (user_id, timestamp, position) tuples."""
    rows = run_sql(data_dir, prepend_definitions(ORDERED_FIXES_SQL)).to_pylist()
    return sorted(
        (row["user_id"], row["produced_at"], (row["latitude"], row["longitude"]))
        for row in rows
    )


def reference_rejected_fixes(data_dir: str) -> dict[tuple, tuple]:
    rejected = {}
    for _, daily_fixes in groupby(
        read_sorted_fixes(data_dir), lambda row: (row[0], row[1].date())
    ):
        _, trusted_at, trusted_position = next(daily_fixes)
        for user_id, timestamp, position in daily_fixes:
            elapsed = timestamp - trusted_at
            distance = metres(trusted_position, position)
            if (
                elapsed > MAX_GAP
                or distance <= 1000 + elapsed.total_seconds() * 102.2 * KNOT
            ):
                trusted_at, trusted_position = timestamp, position
            else:
                rejected[user_id, timestamp] = (trusted_at, pytest.approx(distance))
    return rejected


@pytest.fixture
def small_chunks(spark, monkeypatch):
    """Return a session whose tasks process fixes in small chunks and Arrow batches."""
    monkeypatch.setattr(cleaning, "CHUNK_FIXES", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("session", ["spark", "small_chunks"])
@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir", "empty_dir"])
def test_outlier_filter_matches_reference(request, session, inputs):
    data_dir = request.getfixturevalue(inputs)
    rejected_pdf = to_normalized_pandas(
        queries.track_outlier_filter(request.getfixturevalue(session), data_dir)
    )
    expected = reference_rejected_fixes(data_dir)
    assert len(rejected_pdf) == len(expected)
    assert {
        (row[0], row[1]): (row[2], row[3])
        for row in rejected_pdf.itertuples(index=False)
    } == expected


def test_cleaned_table_contains_all_accepted_fixes_and_no_outliers(
    spark, odd_dir, warehouse
):
    fixes_df = fixes(read_raw(spark, odd_dir))
    trusted_table = warehouse.table(cleaning.TRUSTED_FIXES)
    rejected_table = warehouse.table(cleaning.REJECTED_FIXES)
    cleaning.clean_tracks(fixes_df, trusted_table, rejected_table)
    assert_same_rows(
        trusted_table.read(),
        fixes_df.join(rejected_table.read(), ["user_id", "produced_at"], "left_anti"),
    )
    assert (
        cleaning.flag_outlier_fixes(trusted_table.read())
        .where("trusted_at IS NOT NULL")
        .isEmpty()
    )


def test_blockwise_outlier_detection_on_skewed_hour_matches_reference(
    spark, tables, monkeypatch
):
    rng = Random(3)
    start = at("2025-02-28 10:00")
    base_position = (41.0, 28.9)
    # One hot key has a third of all fixes within one hour. Its outliers occur in bursts, some across block boundaries.
    outlier_indices = {
        n + offset
        for n in rng.sample(range(1, 1200), 40)
        for offset in range(rng.randint(1, 12))
    } | {300, 301}
    rows = [
        make_fix(
            "hot",
            start + timedelta(seconds=3 * n),
            (0.0, 0.0) if n in outlier_indices else base_position,
        )
        for n in range(1200)
    ]
    rows += [
        make_fix(str(n % 24), start + minutes(n // 24), base_position)
        for n in range(2400)
    ]
    data_dir = tables(position_reports=rows)
    monkeypatch.setattr(cleaning, "BLOCK_FIXES", 150)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    flagged_pdf = to_normalized_pandas(
        cleaning.flag_outlier_fixes(fixes(read_raw(session, data_dir))).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert len(flagged_pdf) == len(
        rows
    ) and flagged_pdf.task.value_counts().max() < 0.2 * len(rows)
    rejected_rows = flagged_pdf.dropna().itertuples()
    assert {
        (row.user_id, row.produced_at): (row.trusted_at, row.distance_m)
        for row in rejected_rows
    } == reference_rejected_fixes(data_dir)


def split_into_tracks(rows: list[tuple]) -> list[list[tuple]]:
    tracks = []
    for previous, row in pairwise([None, *rows]):
        if previous is None or previous[0] != row[0] or row[1] - previous[1] > MAX_GAP:
            tracks.append([])
        tracks[-1].append(row)
    return tracks


def is_within_tolerance(track: list[tuple], first: int, last: int) -> bool:
    """Return whether every fix between `first` and `last` is within 100 m of its linearly interpolated position."""
    (_, start, start_pos), (_, end, end_pos) = track[first], track[last]
    delta_lon = (end_pos[1] - start_pos[1] + 180) % 360 - 180
    samples = (
        ((timestamp - start) / (end - start), position)
        for _, timestamp, position in track[first + 1 : last]
    )
    return all(
        metres(
            (
                start_pos[0] + (end_pos[0] - start_pos[0]) * fraction,
                start_pos[1] + delta_lon * fraction,
            ),
            position,
        )
        <= 100
        for fraction, position in samples
    )


def fewest_fixes(track: list[tuple]) -> int:
    min_counts = [1]
    for last in range(1, len(track)):
        min_counts.append(
            1
            + next(
                min_counts[first]
                for first in sorted(range(last), key=min_counts.__getitem__)
                if is_within_tolerance(track, first, last)
            )
        )
    return min_counts[-1]


@pytest.fixture(scope="module")
def noisy_dir(tables) -> str:
    """Write dense straight, turning, noisy and stationary tracks, including antimeridian and high-latitude cases."""
    rng = Random(4)
    start = at("2025-02-28 23:30")
    rows = []
    for n, origin in enumerate(
        ((41.0, 28.9), (-17.0, 179.97), (84.0, 179.9), (0.0, 0.0))
    ):
        route = [
            origin,
            destination_point(origin, 90, 6000),
            destination_point(origin, 60, 11_000),
            destination_point(origin, 100, 16_000),
        ]
        for noise_m in (0, 30, 70):
            clean_reports = make_passage_reports(
                f"{n}-{noise_m}", start, route, 12.0, timedelta(seconds=25)
            )
            noisy_positions = [
                destination_point(
                    (row["latitude"], row["longitude"]),
                    rng.uniform(0, 360),
                    rng.uniform(0, noise_m),
                )
                for row in clean_reports
            ]
            rows += [
                make_fix(row["user_id"], row["produced_at"], position)
                for row, position in zip(clean_reports, noisy_positions, strict=True)
            ]
        rows += [
            make_fix(
                f"{n}-still", start + minutes(m), destination_point(origin, 20 * m, 55)
            )
            for m in range(100)
        ]
    return tables(position_reports=rows)


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_dir", "noisy_dir", "empty_dir"])
def test_simplified_tracks_are_within_tolerance_and_near_minimal(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    simplified_pdf = to_normalized_pandas(queries.track_simplification(spark, data_dir))
    retained_fixes = {
        (user_id, timestamp.to_pydatetime(), tuple(position))
        for user_id, timestamp, *position in simplified_pdf.itertuples(index=False)
    }
    rows = read_sorted_fixes(data_dir)
    assert len(retained_fixes) == len(simplified_pdf) and retained_fixes <= set(rows)
    for track in split_into_tracks(rows):
        retained_indices = [
            index for index, row in enumerate(track) if row in retained_fixes
        ]
        assert retained_indices[0] == 0 and retained_indices[-1] == len(track) - 1
        assert all(
            is_within_tolerance(track, first, last)
            for first, last in pairwise(retained_indices)
        )
    assert len(retained_fixes) <= 1.5 * sum(map(fewest_fixes, split_into_tracks(rows)))


@pytest.mark.parametrize("block_fixes", [1_000_000, 50])
def test_simplification_is_independent_of_partition_count_and_chunk_size(
    spark, noisy_dir, monkeypatch, block_fixes
):
    monkeypatch.setattr(cleaning, "BLOCK_FIXES", block_fixes)

    def run_simplification(num_partitions: int, chunk_size: int):
        monkeypatch.setattr(cleaning, "CHUNK_FIXES", chunk_size)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", chunk_size)
        return queries.track_simplification(session, noisy_dir).toArrow()

    expected = run_simplification(1, 500_000)
    assert_same_rows(run_simplification(64, 500_000), expected)
    assert_same_rows(run_simplification(1, 7), expected)


def test_splits_shared_id_into_individual_vessels(spark, tables):
    start = at("2025-02-28 23:00")
    ground_truth = {}
    rows = []
    # The first two vessels pass head-on, and the third crosses the antimeridian.
    routes = [
        [(41.0, 28.8), (41.0, 29.0)],
        [(41.002, 29.0), (41.002, 28.8)],
        [(-17.0, 179.9), (-17.0, -179.9)],
    ]
    for vessel, route in enumerate(routes):
        interval = timedelta(seconds=61 + 17 * vessel)
        for row in islice(
            generate_shuttle_reports(
                SHARED_ID,
                start + timedelta(seconds=vessel + 0.5**vessel),
                route,
                11.0,
                interval,
            ),
            90,
        ):
            ground_truth[row["produced_at"].replace(tzinfo=None)] = vessel
            rows.append(row)
    unique_id_rows = make_passage_reports(
        "271000001", start, routes[0], 9.0, minutes(1)
    )
    unique_id_rows[20] |= {"latitude": 0.0, "longitude": 0.0}
    missing_position_row = make_fix(SHARED_ID, start - minutes(1), (91.0, 181.0))

    split_pdf = to_normalized_pandas(
        queries.shared_id_track_split(
            spark,
            tables(
                position_reports=[
                    *rows,
                    *rows[::9],
                    *unique_id_rows,
                    missing_position_row,
                ]
            ),
        )
    )
    assert set(split_pdf.user_id) == {SHARED_ID} and len(split_pdf) == len(ground_truth)
    confusion_matrix = defaultdict(Counter)
    for row in split_pdf.itertuples():
        confusion_matrix[row.ship_id][ground_truth[row.produced_at]] += 1
    assert sorted(
        list(vessel_counts.items()) for vessel_counts in confusion_matrix.values()
    ) == [[(vessel, 90)] for vessel in range(3)]
    assert set(split_pdf.ship_fixes) == {90}


def test_shared_id_split_recovers_sample_vessels_with_high_precision_and_recall(
    spark, sample_dir, tables
):
    raw_rows = run_sql(sample_dir, "SELECT * FROM position_reports").to_pylist()
    vessel_ids = set(sorted({row["user_id"] for row in raw_rows} - {SHARED_ID})[::3])
    rows = [
        row | {"user_id": SHARED_ID} for row in raw_rows if row["user_id"] in vessel_ids
    ]
    ground_truth = {
        timestamp: user_id
        for user_id, timestamp, _ in read_sorted_fixes(sample_dir)
        if user_id in vessel_ids
    }
    split_pdf = to_normalized_pandas(
        queries.shared_id_track_split(spark, tables(position_reports=rows))
    )
    predicted = {
        row.produced_at.to_pydatetime(): row.ship_id for row in split_pdf.itertuples()
    }

    def get_consecutive_pairs(vessel_by_time: dict) -> set[tuple]:
        sorted_times = sorted(
            vessel_by_time, key=lambda timestamp: (vessel_by_time[timestamp], timestamp)
        )
        return {
            (a, b)
            for a, b in pairwise(sorted_times)
            if vessel_by_time[a] == vessel_by_time[b] and b - a <= MAX_GAP
        }

    true_positives = get_consecutive_pairs(predicted) & get_consecutive_pairs(
        ground_truth
    )
    assert len(true_positives) > 0.95 * len(
        get_consecutive_pairs(ground_truth)
    ) and len(true_positives) > 0.95 * len(get_consecutive_pairs(predicted))


def test_shared_id_split_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.shared_id_track_split(spark, empty_dir).isEmpty()
