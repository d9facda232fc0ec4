"""Vessel type classification from movement features, to impute types missing from the registry."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.codes import IDLE_BELOW_KN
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
from wakeline.sources.scratch import materialize

INPUT_COLUMNS = ("sog", "true_heading", "rate_of_turn", "navigational_status")

_SPEED_BANDS_KN = (IDLE_BELOW_KN, 5, 8, 11, 14, 18, 103)

# Statuses predictive of vessel type: at anchor, restricted, constrained by draught, moored, fishing and sailing.
_INFORMATIVE_STATUSES = (1, 3, 4, 5, 7, 8)


def build_movement_profiles(reports: DataFrame) -> DataFrame:
    """Build one feature row per vessel. All features use partial aggregation, reducing hot keys before the shuffle."""
    speed = F.col("sog")
    moving_speed = F.when(speed >= IDLE_BELOW_KN, speed)

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    features = {
        "moving_speed": F.avg(moving_speed),
        "moving_speed_sd": F.stddev_pop(moving_speed),
        "cruising_speed": cruising_speed(moving_speed),
        "top_speed": F.max(speed),
        "idle": fraction_where(speed < IDLE_BELOW_KN),
        "no_heading": fraction_where(F.col("true_heading").isNull()),
        "no_turn": fraction_where(F.col("rate_of_turn").isNull()),
        **{
            f"below_{high}_kn": fraction_where(
                (moving_speed >= low) & (moving_speed < high)
            )
            for low, high in pairwise(_SPEED_BANDS_KN)
        },
        **{
            f"status_{code}": fraction_where(F.col("navigational_status") == code)
            for code in _INFORMATIVE_STATUSES
        },
    }
    return reports.groupBy("user_id").agg(
        *(sanitize_feature(expr).alias(name) for name, expr in features.items())
    )


def train_and_predict_vessel_types(
    reports: DataFrame, registry: DataFrame, model_dir: str
) -> TrainingResult:
    """Train on registered vessels outside the holdout set, save the model to `model_dir`, and classify all vessels."""
    profiles = build_movement_profiles(reports)
    labels = registry.select("user_id", F.col("vessel_type").alias("label"))
    vessels = materialize(
        profiles.join(labels, "user_id", "left").withColumn("held_out", is_held_out())
    )
    train_df = vessels.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    model = train_classifier(
        train_df, profiles.columns[1:], model_dir, numTrees=60, maxDepth=7
    )
    predictions = classify(vessels, model).select(
        "user_id", "label", "held_out", F.col("predicted").alias("predicted_type")
    )
    return report(
        predictions, evaluate_classifier(predictions, "predicted_type"), model_dir
    )
