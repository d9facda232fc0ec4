"""Predefined machine learning queries. Each takes a SparkSession and the directory of input tables.

Models and their metrics are saved to `model_dir`, which must be a new directory and defaults to a temporary one.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.defaults import TRAIN_UNTIL
from wakeline.learning import (
    anomalies,
    arrivals,
    behaviour,
    forecast,
    lanes,
    statuses,
    vessel_types,
)
from wakeline.plans.staging import fixes, stage
from wakeline.sources.inputs import read_input, read_raw
from wakeline.sources.scratch import create_scratch_folder


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or create_scratch_folder(spark, "model")


def vessel_type_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the type of every reporting vessel from its movement features."""
    reports = stage(read_raw(spark, data_dir), *vessel_types.INPUT_COLUMNS)
    registry = read_input(spark, data_dir, "vessel_registry")
    return vessel_types.train_and_predict_vessel_types(
        reports, registry, _resolve_model_dir(spark, model_dir)
    ).predictions


def status_inference(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the navigational status of every report from its motion features."""
    reports = stage(read_raw(spark, data_dir), *statuses.INPUT_COLUMNS)
    return statuses.train_and_predict_statuses(
        reports, _resolve_model_dir(spark, model_dir)
    ).predictions


def arrival_time_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual minutes to port for each fix in the test period."""
    positions = fixes(read_raw(spark, data_dir), *arrivals.INPUT_COLUMNS)
    ports = read_input(spark, data_dir, "ports")
    return arrivals.train_and_predict_arrivals(
        positions, ports, TRAIN_UNTIL, _resolve_model_dir(spark, model_dir)
    ).predictions


def position_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast positions about ten minutes ahead for each moving vessel in the test period."""
    positions = fixes(read_raw(spark, data_dir), *forecast.INPUT_COLUMNS)
    return forecast.train_and_forecast_positions(
        positions, TRAIN_UNTIL, _resolve_model_dir(spark, model_dir)
    ).predictions


def behaviour_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each vessel's speed profile and assign it to one of six clusters."""
    return behaviour.cluster_vessels(
        stage(read_raw(spark, data_dir), "sog"), _resolve_model_dir(spark, model_dir)
    ).predictions


def track_anomaly_detection(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the anomaly score and most anomalous aspect of every track."""
    positions = fixes(read_raw(spark, data_dir), *anomalies.INPUT_COLUMNS)
    return anomalies.train_and_score_anomalies(
        positions, _resolve_model_dir(spark, model_dir)
    ).predictions


def route_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover shipping lanes between ports and return a representative path for each."""
    return lanes.discover_lanes(
        fixes(read_raw(spark, data_dir)), read_input(spark, data_dir, "ports")
    )
