"""Track-level anomaly detection.

Each position fix yields several observations, such as its speed given its grid cell or its turn given its speed.
The model is the conditional frequency of each observation, with all vessels weighted equally so that no high-volume
id dominates the baseline. A track's mean surprisal for each aspect is then standardised against all tracks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.analytics.tracks import with_track_start
from wakeline.functions.clock import DAY, seconds_between, slot_no
from wakeline.functions.codes import UNDER_WAY_KN
from wakeline.functions.geo import (
    KNOT_M_PER_S,
    distance_m,
    point_from_columns,
    wrap_degrees,
)
from wakeline.learning.training import TrainingResult, report, summary
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

INPUT_COLUMNS = ("sog", "cog")

# Flag tracks whose surprisal is at least this many standard deviations above the median.
ANOMALY_THRESHOLD = 4.0

_TRACK_KEYS = ["user_id", "started_at"]
_CONTEXT_KEYS = ["aspect", "context"]

# Additive smoothing: each context gets one extra vessel's weight, spread uniformly over this many values.
_PRIOR_VALUES = 20

# Shrink each track's surprisal towards the median, as if it had this many additional typical fixes.
_PRIOR_FIXES = 5

_MIN_SPREAD = 0.1
_IQR_PER_SD = 1.349


def _log2_bucket(value: Column) -> Column:
    """Bucket the absolute value into ranges that double in width: 0, 1 to 2, 3 to 6, and so on."""
    return F.floor(F.log2(1 + F.abs(value)))


def _grid_cell_id(cells_per_degree: int) -> Column:
    position = point_from_columns()
    return F.floor(position.latitude * cells_per_degree) * 2**20 + F.floor(
        position.longitude * cells_per_degree
    )


def count_observations(fixes: DataFrame) -> DataFrame:
    """Count each track's fixes by `aspect`, `context` and `value`."""
    speed, course = F.col("sog"), F.col("cog")
    same_track = F.col("produced_at") > F.col("started_at")
    gap_seconds = F.when(
        same_track, seconds_between("previous_produced_at", "produced_at")
    )
    under_way = F.least(speed, "previous_sog") >= UNDER_WAY_KN
    expected_m = gap_seconds * KNOT_M_PER_S * (speed + F.col("previous_sog")) / 2
    residual_m = (
        distance_m(point_from_columns("previous_"), point_from_columns()) - expected_m
    )
    aspects = {
        "place": (_grid_cell_id(1), _grid_cell_id(16)),
        "speed": (_grid_cell_id(32), F.floor(F.sqrt(speed) * 1.5)),
        "course": (
            _grid_cell_id(32),
            F.when(speed >= UNDER_WAY_KN, F.floor(course / 45)),
        ),
        "acceleration": (
            _log2_bucket(speed),
            F.when(same_track, _log2_bucket(speed - F.col("previous_sog"))),
        ),
        "turning": (
            _log2_bucket(speed),
            F.when(
                same_track & under_way,
                _log2_bucket(wrap_degrees(course - F.col("previous_cog")) / 10),
            ),
        ),
        "jumps": (F.lit(0), _log2_bucket(residual_m / 250)),
        "silence": (_log2_bucket(speed), F.floor(gap_seconds / 300)),
    }
    unpivoted = F.stack(
        F.lit(len(aspects)),
        *(
            expr
            for name, (context, value) in aspects.items()
            for expr in (F.lit(name), context.cast("bigint"), value)
        ),
    )
    return (
        with_track_start(fixes, "latitude", "longitude", "sog", "cog")
        .select(*_TRACK_KEYS, "produced_at", unpivoted.alias(*_CONTEXT_KEYS, "value"))
        .dropna()
        .groupBy(*_TRACK_KEYS, *_CONTEXT_KEYS, "value")
        .agg(F.count("*").alias("fixes"), F.max("produced_at").alias("ended_at"))
    )


def train(observations: DataFrame) -> DataFrame:
    """Compute the surprisal in nats (`surprise`) of each value per context, and a fallback for `unseen` values."""
    # A context has at most a few hundred values, so both windows have small partitions.
    vessel_counts = observations.groupBy("user_id", *_CONTEXT_KEYS, "value").agg(
        F.sum("fixes").alias("fixes")
    )
    share = F.col("fixes") / F.sum("fixes").over(
        Window.partitionBy("user_id", *_CONTEXT_KEYS)
    )
    weights = (
        vessel_counts.withColumn("share", share)
        .groupBy(*_CONTEXT_KEYS, "value")
        .agg(F.sum("share").alias("weight"))
    )
    vessel_count = F.sum("weight").over(Window.partitionBy(*_CONTEXT_KEYS))
    surprisal = -F.log((F.col("weight") + 1 / _PRIOR_VALUES) / (vessel_count + 1))
    unseen_surprisal = F.log(_PRIOR_VALUES * (vessel_count + 1))
    return weights.select(
        *_CONTEXT_KEYS,
        "value",
        surprisal.alias("surprise"),
        unseen_surprisal.alias("unseen"),
    )


def score_tracks(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row per track with its anomaly `score` in standard deviations and top-scoring aspect (`reason`)."""
    join_keys = [
        name for name in model.columns if name not in ("value", "surprise", "unseen")
    ]
    context_defaults = model.groupBy(*join_keys).agg(F.max("unseen").alias("unseen"))
    observations = lookup_join(
        observations, context_defaults, join_keys, "left", spread_by=_TRACK_KEYS
    )
    surprisal = F.coalesce("surprise", "unseen", F.log(F.lit(float(_PRIOR_VALUES))))
    aspect_stats = materialize(
        lookup_join(
            observations,
            model.drop("unseen"),
            [*join_keys, "value"],
            "left",
            spread_by=_TRACK_KEYS,
        )
        .groupBy(*_TRACK_KEYS, "aspect")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.max("ended_at").alias("ended_at"),
            (F.sum(surprisal * F.col("fixes")) / F.sum("fixes")).alias("surprise"),
        )
    )
    quartiles = aspect_stats.groupBy("aspect").agg(
        F.percentile_approx("surprise", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    robust_stddev = F.greatest((q3 - q1) / _IQR_PER_SD, F.lit(_MIN_SPREAD))
    score = (
        (F.col("surprise") - median)
        / robust_stddev
        * F.col("fixes")
        / (F.col("fixes") + _PRIOR_FIXES)
    )
    return (
        # The quartiles are safe to broadcast: one row for each of the seven aspects.
        aspect_stats.join(F.broadcast(quartiles), "aspect")
        .withColumn("score", score)
        .groupBy(*_TRACK_KEYS)
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.max("fixes").alias("fixes"),
            F.max("score").alias("score"),
            F.max_by("aspect", F.struct("score", "aspect")).alias("reason"),
        )
        .withColumn("is_anomalous", F.col("score") >= ANOMALY_THRESHOLD)
    )


def train_and_score_anomalies(fixes: DataFrame, model_dir: str) -> TrainingResult:
    """Train on all `fixes`, save the model to `model_dir`, and compute an out-of-fold score for every track.

    To avoid leakage, tracks that start on even days are scored by a model trained on odd days, and vice versa.
    If all tracks fall in the same fold, they are scored by the saved model.
    """
    observations = materialize(
        count_observations(fixes).withColumn(
            "fold", F.pmod(slot_no(_TRACK_KEYS[1], DAY), F.lit(2))
        )
    )
    train(observations).write.parquet(f"{model_dir}/model")
    model = fixes.sparkSession.read.parquet(f"{model_dir}/model")
    if observations.select("fold").distinct().count() == 2:
        even_model, odd_model = (
            train(observations.filter(F.col("fold") != fold)).withColumn(
                "fold", F.lit(fold)
            )
            for fold in (0, 1)
        )
        model = materialize(even_model.union(odd_model))
    scored = materialize(score_tracks(observations, model))
    return report(
        scored,
        summary(
            scored, tracks=F.count("*"), anomalous_tracks=F.count_if("is_anomalous")
        ),
        model_dir,
    )
