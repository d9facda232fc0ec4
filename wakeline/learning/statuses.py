"""Navigational status inference from motion, for reports whose status is undefined or unreliable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import with_hour_no
from wakeline.functions.codes import IDLE_BELOW_KN
from wakeline.functions.geo import (
    EARTH_RADIUS_M,
    grid_cell,
    has_position,
    point_from_columns,
    wrap_degrees,
)
from wakeline.learning.training import (
    TrainingResult,
    evaluate_classifier,
    classify,
    cruising_speed,
    sanitize_feature,
    is_held_out,
    report,
    train_classifier,
)
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

INPUT_COLUMNS = ("latitude", "longitude", "sog", "cog", "navigational_status")

# Statuses that can be inferred from motion: under engine, at anchor, moored, fishing and sailing.
LEARNED_STATUSES = (0, 1, 5, 7, 8)

_LOCAL_FEATURES = ("speed", "swing_m", "nearby_speed", "nearby_turn")
FEATURES = (*_LOCAL_FEATURES, "cruising_speed", "slow_share")

_NEIGHBOURS = 4

# Group by region as well as vessel id to separate most vessels that share an id.
_REGION_KEYS = ["user_id", "cell_y", "cell_x"]
_REGIONS_PER_DEGREE = 4
_SPOTS_PER_DEGREE = 128


def build_motion_features(reports: DataFrame) -> DataFrame:
    """Build features from each report, adjacent reports in the same hour, and its vessel's regional speed profile."""
    local_features = materialize(_build_local_motion_features(reports))
    moving_speed = F.when(F.col("sog") >= IDLE_BELOW_KN, F.col("sog"))
    speed_profiles = local_features.groupBy(*_REGION_KEYS).agg(
        cruising_speed(moving_speed).alias("cruising_speed"),
        F.avg((moving_speed < 5).cast("int")).alias("slow_share"),
    )
    return lookup_join(
        local_features,
        materialize(speed_profiles),
        _REGION_KEYS,
        "left",
        spread_by=["produced_at"],
    ).select(
        "user_id",
        "produced_at",
        "navigational_status",
        *(sanitize_feature(F.col(name)).alias(name) for name in FEATURES)
    )


def _build_local_motion_features(reports: DataFrame) -> DataFrame:
    valid_coordinates = {
        name: F.when(has_position(), F.col(name)) for name in ("latitude", "longitude")
    }
    with_region = (
        with_hour_no(reports)
        .withColumns(valid_coordinates)
        .select("*", *grid_cell(_REGIONS_PER_DEGREE))
    )
    hour_window = Window.partitionBy(*_REGION_KEYS, "hour_no").orderBy("produced_at")
    rolling_window = hour_window.rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    speed = F.col("sog")
    turn = F.when(
        speed >= IDLE_BELOW_KN,
        F.abs(wrap_degrees(F.col("cog") - F.lag("cog").over(hour_window))),
    )

    # Position variance separates anchored vessels, which swing around the anchor, from moored ones.
    idle_north_m = F.when(
        ~F.coalesce(speed >= IDLE_BELOW_KN, F.lit(False)),
        F.radians("latitude") * EARTH_RADIUS_M,
    )
    fine_cell_window = Window.partitionBy(
        *_REGION_KEYS,
        "hour_no",
        *(F.floor(degrees * _SPOTS_PER_DEGREE) for degrees in point_from_columns())
    )
    return (
        with_region.withColumn("turn", turn)
        .withColumns(
            {
                "nearby_speed": F.avg(speed).over(rolling_window),
                "nearby_turn": F.avg("turn").over(rolling_window),
            }
        )
        .withColumns(
            {
                "swing_m": F.stddev(idle_north_m).over(fine_cell_window),
                "speed": F.coalesce(speed, "nearby_speed"),
            }
        )
        .select(
            *_REGION_KEYS, "produced_at", "navigational_status", "sog", *_LOCAL_FEATURES
        )
    )


def train_and_predict_statuses(reports: DataFrame, model_dir: str) -> TrainingResult:
    """Train on vessels outside the holdout set, save the model to `model_dir`, and predict every report's status."""
    status = F.col("navigational_status")
    label = F.when(status.isin(*LEARNED_STATUSES), status)
    features_df = build_motion_features(reports).withColumns(
        {"label": label, "held_out": is_held_out()}
    )
    train_df = features_df.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    model = train_classifier(
        train_df,
        FEATURES,
        model_dir,
        numTrees=8,
        maxDepth=6,
        featureSubsetStrategy="0.7",
    )
    predicted = F.col("predicted").cast("smallint").alias("predicted_status")
    predictions = materialize(
        classify(features_df, model).select(
            "user_id", "produced_at", "label", "held_out", predicted
        )
    )
    return report(
        predictions, evaluate_classifier(predictions, "predicted_status"), model_dir
    )
