"""Position forecasting for moving vessels, about ten minutes ahead.

Dead reckoning is accurate until a vessel turns or slows down, which tends to happen in the same locations. The
model is a lookup table of historical along-track and cross-track displacement by grid cell and course sector.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.tracks import VESSEL_KEY, is_jump
from wakeline.functions.clock import timestamp_lit, seconds_between, add_interval
from wakeline.functions.codes import UNDER_WAY_KN
from wakeline.functions.geo import (
    KNOT_M_PER_S,
    bearing,
    apply_offset,
    distance_m,
    grid_cell,
    offset_m,
    point_from_columns,
)
from wakeline.learning.training import TrainingResult, report, summary
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequence import asof_join_forward, with_previous
from wakeline.sources.scratch import materialize

INPUT_COLUMNS = ("sog", "cog")
MIN_HORIZON = timedelta(minutes=10)
MAX_HORIZON = timedelta(minutes=15)

_CELL_SECTOR_KEYS = ["cell_y", "cell_x", "sector"]
_CELLS_PER_DEGREE = 64
_SECTOR_DEGREES = 30
_MIN_EXAMPLES = 3
_MIN_CORRECTION = 0.1


def build_forecast_examples(fixes: DataFrame) -> DataFrame:
    """Join each under-way fix to its vessel's first fix 10 to 15 minutes later (`target_*`); drop unmatched fixes."""
    steps = with_previous(
        fixes, VESSEL_KEY, "produced_at", ["latitude", "longitude"]
    ).withColumns(
        {
            "step_seconds": seconds_between("previous_produced_at", "produced_at"),
            "step_m": distance_m(point_from_columns("previous_"), point_from_columns()),
        }
    )
    last_step_course = F.when(
        ~is_jump(), bearing(point_from_columns("previous_"), point_from_columns())
    )
    origins = steps.filter(F.col("sog") >= UNDER_WAY_KN).select(
        "user_id",
        "produced_at",
        "latitude",
        "longitude",
        "sog",
        F.coalesce(F.when(F.col("cog") < 360, F.col("cog")), last_step_course).alias(
            "course"
        ),
    )
    targets = fixes.select(
        "user_id",
        F.col("produced_at").alias("target_at"),
        F.col("latitude").alias("target_latitude"),
        F.col("longitude").alias("target_longitude"),
    )
    with_due_at = origins.withColumn("due_at", add_interval("produced_at", MIN_HORIZON))
    return asof_join_forward(
        with_due_at,
        targets,
        VESSEL_KEY,
        "due_at",
        "target_at",
        MAX_HORIZON - MIN_HORIZON,
    ).drop("due_at")


def _with_cell_and_sector(examples: DataFrame) -> DataFrame:
    sector = F.floor(F.pmod("course", F.lit(360)) / _SECTOR_DEGREES).alias("sector")
    reckoned_m = (
        F.col("sog") * KNOT_M_PER_S * seconds_between("produced_at", "target_at")
    )
    return examples.select(
        "*", *grid_cell(_CELLS_PER_DEGREE), sector, reckoned_m.alias("reckoned_m")
    )


def _rotate(x: Column, y: Column, degrees: Column) -> tuple[Column, Column]:
    angle = F.radians(degrees)
    return x * F.cos(angle) - y * F.sin(angle), x * F.sin(angle) + y * F.cos(angle)


def train(examples: DataFrame) -> DataFrame:
    """Compute median `ahead` and `starboard` offsets per cell and sector, as fractions of dead-reckoned distance."""
    along_track_m, cross_track_m = _rotate(
        *offset_m(point_from_columns(), point_from_columns("target_")), -F.col("course")
    )
    displacements = _with_cell_and_sector(
        examples.filter(F.col("course").isNotNull())
    ).select(
        *_CELL_SECTOR_KEYS,
        (along_track_m / F.col("reckoned_m")).alias("ahead"),
        (cross_track_m / F.col("reckoned_m")).alias("starboard"),
    )
    return (
        # Drop outliers: a target far beyond the dead-reckoned distance is a bad fix or another vessel sharing the id.
        displacements.filter(F.hypot("ahead", "starboard") < 3)
        .groupBy(*_CELL_SECTOR_KEYS)
        .agg(
            F.count("*").alias("cases"),
            *(
                F.percentile_approx(name, 0.5, 100).alias(name)
                for name in ("ahead", "starboard")
            ),
        )
        .filter(F.col("cases") >= _MIN_EXAMPLES)
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the position at `target_at` by dead reckoning, with model corrections of at least `_MIN_CORRECTION`."""
    corrections = model.filter(
        F.hypot(F.col("ahead") - 1, "starboard") >= _MIN_CORRECTION
    ).drop("cases")
    joined = lookup_join(
        _with_cell_and_sector(examples),
        corrections,
        _CELL_SECTOR_KEYS,
        "left",
        spread_by=["produced_at"],
    )
    reckoned_m = F.when(F.col("course").isNotNull(), F.col("reckoned_m")).otherwise(0.0)
    along_track_m = reckoned_m * F.coalesce("ahead", F.lit(1.0))
    cross_track_m = reckoned_m * F.coalesce("starboard", F.lit(0.0))
    predicted = apply_offset(
        point_from_columns(),
        *_rotate(along_track_m, cross_track_m, F.coalesce("course", F.lit(0.0))),
    )
    return joined.select(
        *examples.columns,
        predicted.latitude.alias("predicted_latitude"),
        predicted.longitude.alias("predicted_longitude"),
    )


def train_and_forecast_positions(
    fixes: DataFrame, train_until: datetime, model_dir: str
) -> TrainingResult:
    """Train on targets before `train_until`, save the model to `model_dir`, and forecast for fixes from then on."""
    examples = materialize(build_forecast_examples(fixes))
    train(
        examples.filter(F.col("target_at") < timestamp_lit(train_until))
    ).write.parquet(f"{model_dir}/model")
    model = fixes.sparkSession.read.parquet(f"{model_dir}/model")
    forecasts = predict(
        examples.filter(F.col("produced_at") >= timestamp_lit(train_until)), model
    )
    metrics = summary(
        forecasts,
        test_cases=F.count("*"),
        median_error_m=F.percentile_approx(
            distance_m(point_from_columns("predicted_"), point_from_columns("target_")),
            0.5,
        ),
        baseline_error_m=F.percentile_approx(
            distance_m(point_from_columns(), point_from_columns("target_")), 0.5
        ),
    )
    return report(
        forecasts.select(
            "user_id",
            "produced_at",
            "target_at",
            "predicted_latitude",
            "predicted_longitude",
        ),
        metrics,
        model_dir,
    )
