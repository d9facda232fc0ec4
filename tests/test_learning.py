"""Tests for the ML models, evaluated on held-out vessels or days."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    NO_READINGS,
    at,
    make_fix,
    metres,
    minutes,
    destination_point,
    make_passage_reports,
    make_port,
    report,
    generate_shuttle_reports,
    make_stationary_reports,
)
from tests.compare import to_normalized_pandas, sql_to_pandas
from wakeline.catalogue import QUERIES
from wakeline.learning import behaviour, queries
from wakeline.learning.training import load_model

WEST, EAST = (-17.0, 179.93), (-17.0, -179.93)
CRUISING_KN = {"cargo": 14.0, "fishing": 4.0, "passenger": 22.0}
KEY = ["user_id", "produced_at"]


def is_held_out(user_id: str) -> bool:
    return user_id[-1] in "012"


def read_scores(model_dir) -> dict:
    return json.loads((model_dir / "scores.json").read_text())


@pytest.fixture(scope="module")
def fleet() -> dict[str, list[dict]]:
    """Generate 90 vessels that anchor and then shuttle across the antimeridian, on a training day and a test day."""
    rng, reports, registry = Random(9), [], []
    for vessel_no in range(90):
        user_id, vessel_type = str(271_000_000 + vessel_no), rng.choice(
            list(CRUISING_KN)
        )
        registry.append(
            {"user_id": user_id, "vessel_type": vessel_type if vessel_no % 13 else None}
        )
        for day in ("2025-02-27", "2025-02-28"):
            start, anchor = at(f"{day} 06:00") + minutes(
                rng.uniform(0, 60)
            ), destination_point(WEST, 270, 3000)
            anchored_positions = (
                destination_point(anchor, rng.uniform(0, 360), 60) for _ in range(12)
            )
            reports += [
                make_fix(
                    user_id,
                    start + minutes(2 * n),
                    position,
                    sog=0.2,
                    navigational_status=1,
                )
                for n, position in enumerate(anchored_positions)
            ]
            knots = round(CRUISING_KN[vessel_type] * rng.uniform(0.8, 1.2), 1)
            status = 7 if vessel_type == "fishing" else 0
            shuttle_reports = generate_shuttle_reports(
                user_id,
                start + minutes(40),
                [WEST, EAST],
                knots,
                minutes(2),
                navigational_status=status,
            )
            reports += islice(shuttle_reports, 110)
    for row in rng.sample(reports, len(reports) // 25):
        row |= rng.choice(
            (
                NO_READINGS,
                {"navigational_status": 15},
                {"latitude": 91.0, "longitude": 181.0},
            )
        )
    reports_without_readings = [
        report("2710005", at("2025-02-28 12:00") + minutes(n), **NO_READINGS)
        for n in range(12)
    ]
    return {
        "position_reports": reports + reports[::50] + reports_without_readings,
        "vessel_registry": [
            *registry,
            {"user_id": "never heard", "vessel_type": "tug"},
        ],
        "ports": [make_port(1, WEST), make_port(2, EAST)],
    }


@pytest.fixture(scope="module")
def fleet_dir(tables, fleet) -> str:
    return tables(**fleet)


def test_vessel_type_classifier_fits_on_training_vessels_only(
    spark, tables, fleet, fleet_dir, tmp_path
):
    predictions = (
        to_normalized_pandas(
            queries.vessel_type_classifier(spark, fleet_dir, str(tmp_path))
        )
        .set_index("user_id")
        .sort_index()
    )
    assert len(predictions) == 91 and set(predictions.predicted_type) == set(
        CRUISING_KN
    )
    assert list(predictions.held_out) == list(map(is_held_out, predictions.index))
    test_set = predictions[predictions.held_out & predictions.label.notna()]
    accuracy = (test_set.label == test_set.predicted_type).mean()
    assert accuracy >= 0.9 and read_scores(tmp_path)["accuracy"] == pytest.approx(
        accuracy
    )
    assert load_model(str(tmp_path)).stages

    relabelled = [
        row | {"vessel_type": "tug"} if is_held_out(row["user_id"]) else row
        for row in fleet["vessel_registry"]
    ]
    rerun_predictions = to_normalized_pandas(
        queries.vessel_type_classifier(
            spark, tables(**fleet | {"vessel_registry": relabelled})
        )
    )
    assert (
        rerun_predictions.set_index("user_id")
        .sort_index()
        .predicted_type.equals(predictions.predicted_type)
    )


def test_status_inference_beats_baseline_without_label_leakage(
    spark, tables, fleet, fleet_dir
):
    predictions = (
        to_normalized_pandas(queries.status_inference(spark, fleet_dir))
        .set_index(KEY)
        .sort_index()
    )
    assert len(predictions) == len(
        sql_to_pandas(fleet_dir, "-- uses: reports\nFROM reports")
    )
    labelled = predictions[predictions.label.notna()]
    test_set = labelled[labelled.held_out]
    majority_label = labelled[~labelled.held_out].label.mode()[0]
    assert (test_set.label != test_set.predicted_status).sum() <= 0.2 * (
        test_set.label != majority_label
    ).sum()

    corrupted_fields = {"navigational_status": 8, "message_id": 3}
    reports = [
        row | corrupted_fields if is_held_out(row["user_id"]) else row
        for row in fleet["position_reports"]
    ]
    rerun_predictions = to_normalized_pandas(
        queries.status_inference(spark, tables(position_reports=reports))
    )
    assert (
        rerun_predictions.set_index(KEY)
        .sort_index()
        .predicted_status.equals(predictions.predicted_status)
    )


ARRIVAL_CASES_SQL = """-- uses: port_fixes
SELECT f.user_id, f.produced_at, p.port_id, p.produced_at AS arrived_at,
       (epoch_us(p.produced_at) - epoch_us(f.produced_at)) / 6e7 AS minutes
FROM port_fixes f ASOF JOIN (FROM port_fixes WHERE port_id IS NOT NULL) p
    ON f.user_id = p.user_id AND f.produced_at < p.produced_at
WHERE f.port_id IS NULL AND p.produced_at <= f.produced_at + INTERVAL 2 HOUR"""

FORECAST_CASES_SQL = """-- uses: fixes
SELECT f.user_id, f.produced_at, f.latitude, f.longitude,
       t.produced_at AS due_at, t.latitude AS target_latitude, t.longitude AS target_longitude
FROM fixes f ASOF JOIN fixes t ON f.user_id = t.user_id AND f.produced_at + INTERVAL 10 MINUTE <= t.produced_at
WHERE f.sog >= 2 AND t.produced_at <= f.produced_at + INTERVAL 15 MINUTE"""


def join_ground_truth(
    predictions: pd.DataFrame, ground_truth: pd.DataFrame
) -> pd.DataFrame:
    """Join predictions to the test period's ground truth and assert a one-to-one match."""
    joined = predictions.merge(
        ground_truth[ground_truth.produced_at >= "2025-02-28"],
        "outer",
        KEY,
        suffixes=("", "_true"),
    )
    assert len(joined) == len(predictions) > 0 and joined.notna().all(axis=None)
    return joined


def test_arrival_time_model_beats_median_baseline(spark, fleet_dir, tmp_path):
    ground_truth = sql_to_pandas(fleet_dir, ARRIVAL_CASES_SQL)
    results = join_ground_truth(
        to_normalized_pandas(
            queries.arrival_time_model(spark, fleet_dir, str(tmp_path))
        ),
        ground_truth,
    )
    assert results.port_id.equals(results.port_id_true) and np.allclose(
        results.actual_minutes, results.minutes
    )
    assert (results.predicted_minutes >= 0).all()
    mae = (results.predicted_minutes - results.minutes).abs().mean()
    assert (
        mae
        <= 0.5
        * (
            ground_truth[ground_truth.arrived_at < "2025-02-28"].minutes.median()
            - results.minutes
        )
        .abs()
        .mean()
    )
    assert read_scores(tmp_path)["mean_error_minutes"] == pytest.approx(mae)


@pytest.mark.parametrize("inputs", ["fleet_dir", "odd_dir"])
def test_position_forecast_beats_stationary_baseline(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    results = join_ground_truth(
        to_normalized_pandas(queries.position_forecast(spark, data_dir)),
        sql_to_pandas(data_dir, FORECAST_CASES_SQL),
    )
    assert results.target_at.equals(results.due_at)
    assert (results.predicted_latitude.abs() <= 90).all() and (
        results.predicted_longitude.abs() <= 180
    ).all()

    def median_error_m(prefix: str) -> float:
        positions = zip(
            results[f"{prefix}latitude"], results[f"{prefix}longitude"], strict=True
        )
        return np.median(
            list(
                map(
                    metres,
                    positions,
                    zip(results.target_latitude, results.target_longitude, strict=True),
                )
            )
        )

    assert median_error_m("predicted_") <= 0.4 * median_error_m("")


def test_behaviour_clusters_are_compact_and_centroids_are_saved(
    spark, fleet_dir, tmp_path
):
    feature_cols = list(behaviour.FEATURES)
    clustered = to_normalized_pandas(
        queries.behaviour_clusters(spark, fleet_dir, str(tmp_path))
    ).sort_values("user_id")
    speeds = sql_to_pandas(
        fleet_dir,
        "-- uses: staged\nSELECT user_id, sog::DOUBLE AS sog FROM staged WHERE sog IS NOT NULL",
    )
    expected = speeds.groupby("user_id").sog.agg(
        ["mean", lambda sog: sog.std(ddof=0), lambda sog: (sog < 0.5).mean()]
    )
    assert np.allclose(clustered[feature_cols], expected)

    scaled_features = (
        clustered[feature_cols] - clustered[feature_cols].mean()
    ) / clustered[feature_cols].std(ddof=0)
    centroids = scaled_features.groupby(clustered.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clustered)), clustered.cluster_no].sum()
        <= 0.4 * (scaled_features**2).sum().sum()
    )
    saved_centroids = pd.read_parquet(tmp_path / "centres").sort_values("cluster_no")
    assert np.allclose(
        saved_centroids[feature_cols],
        clustered.groupby("cluster_no")[feature_cols].mean(),
        rtol=0.01,
    )


def test_injected_anomalies_score_highest(spark, tables, fleet):
    rng = Random(10)
    start = at("2025-02-28 07:00")
    interval = minutes(2)
    base_track = make_passage_reports("zigzag", start, [WEST, EAST], 14.0, interval)
    anomalies = [
        row | {"cog": (row["cog"] + rng.uniform(-170, 170)) % 360} for row in base_track
    ]
    anomalies += [
        row
        | {
            "user_id": "teleport",
            "longitude": base_track[-n % len(base_track) if n % 2 else n]["longitude"],
        }
        for n, row in enumerate(base_track)
    ]
    anomalies += make_passage_reports(
        "racer", start, [WEST, EAST], 60.0, timedelta(seconds=20)
    )
    anomalies += make_passage_reports(
        "stray",
        start,
        [destination_point(WEST, 200, 40_000), destination_point(EAST, 170, 40_000)],
        14.0,
        interval,
    )

    scored = to_normalized_pandas(
        queries.track_anomaly_detection(
            spark, tables(position_reports=fleet["position_reports"] + anomalies)
        )
    )
    top_scored = scored.nlargest(4, "score")
    assert (
        set(top_scored.user_id) == {"zigzag", "teleport", "racer", "stray"}
        and top_scored.is_anomalous.all()
    )
    assert scored.is_anomalous.mean() <= 0.05


def test_distinct_routes_between_same_ports_form_separate_lanes(spark, tables):
    rng, rows = Random(12), []
    midpoint = (-17.0, 180.0)
    detour = destination_point(midpoint, 0, 6000)
    for vessel_no in range(14):
        user_id = str(vessel_no)
        start = at("2025-02-28 06:00") + minutes(7 * vessel_no)
        waypoint = destination_point(
            detour if vessel_no < 5 else midpoint, rng.uniform(0, 360), 300
        )
        track = make_passage_reports(
            user_id,
            start + minutes(20),
            [WEST, waypoint, EAST],
            rng.uniform(8, 20),
            minutes(1),
        )
        track[9] |= {"latitude": 0.0, "longitude": 0.0}
        arrival = track[-1]["produced_at"] + minutes(1)
        rows += (
            make_stationary_reports(user_id, start, WEST, 4, minutes(5))
            + track
            + make_stationary_reports(user_id, arrival, EAST, 4, minutes(5))
        )

    lanes = to_normalized_pandas(
        queries.route_discovery(
            spark,
            tables(
                position_reports=rows, ports=[make_port(1, WEST), make_port(2, EAST)]
            ),
        )
    )
    lane_midpoints = lanes[lanes.waypoint_no == 8].sort_values("lane_no")
    assert lane_midpoints[
        ["from_port_id", "to_port_id", "lane_no", "voyages"]
    ].values.tolist() == [[1, 2, 1, 9], [1, 2, 2, 5]]
    for lane, waypoint in zip(
        lane_midpoints.itertuples(), (midpoint, detour), strict=True
    ):
        assert metres((lane.latitude, lane.longitude), waypoint) < 1500
    assert (
        lanes.groupby("lane_no").waypoint_no.apply(sorted).tolist()
        == [list(range(17))] * 2
    )


def test_route_discovery_handles_multi_day_unclustered_and_untracked_voyages(
    spark, tables
):
    origin = (40.0, -30.0)
    destination = destination_point((40.0, -30.0), 90, 580_000)
    rows = []
    routes = [[origin, destination]] * 4 + [
        [origin, destination_point(origin, 60, 330_000), destination]
    ]
    for vessel_no, route in enumerate(routes):
        user_id = str(vessel_no)
        start = at("2025-02-23 06:00") + minutes(45 * vessel_no)
        track = make_passage_reports(
            user_id, start + minutes(20), route, 10.0, minutes(20)
        )
        assert track[-1]["produced_at"] - start > timedelta(hours=30)
        arrival = track[-1]["produced_at"] + minutes(20)
        received_reports = track[:5] + track[-5:] if vessel_no == 0 else track
        rows += (
            make_stationary_reports(user_id, start, origin, 4, minutes(5))
            + received_reports
            + make_stationary_reports(user_id, arrival, destination, 4, minutes(5))
        )

    lanes = to_normalized_pandas(
        queries.route_discovery(
            spark,
            tables(
                position_reports=rows,
                ports=[make_port(1, origin), make_port(2, destination)],
            ),
        )
    )
    assert lanes.groupby("kind").voyages.max().to_dict() == {
        "lane": 3,
        "unclustered": 1,
        "untracked": 1,
    }
    assert lanes[lanes.kind == "lane"].length_m.between(570_000, 585_000).all()


def test_all_models_handle_edge_case_and_empty_inputs(spark, odd_dir, empty_dir):
    models = [
        query for query in QUERIES.values() if query.__module__ == queries.__name__
    ]
    with ThreadPoolExecutor(5) as pool:
        edge_case_results = pool.map(
            lambda query: to_normalized_pandas(query(spark, odd_dir)), models
        )
        empty_results = pool.map(
            lambda query: to_normalized_pandas(query(spark, empty_dir)), models
        )
    for edge_case_result, empty_result in zip(
        edge_case_results, empty_results, strict=True
    ):
        assert empty_result.empty and list(empty_result.columns) == list(
            edge_case_result.columns
        )
        assert len(edge_case_result) and edge_case_result.drop(
            columns="label", errors="ignore"
        ).notna().all(axis=None)
