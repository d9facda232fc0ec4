"""Prediction of a vessel's remaining travel time to its destination port."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.ports import with_port
from wakeline.analytics.tracks import VESSEL_KEY
from wakeline.functions.clock import (
    MINUTE,
    timestamp_lit,
    seconds_between,
    is_within_interval,
)
from wakeline.functions.codes import IDLE_BELOW_KN
from wakeline.functions.geo import KNOT_M_PER_S, bearing, distance_m, point_from_columns
from wakeline.learning.training import (
    SEED,
    TrainingResult,
    sanitize_feature,
    report,
    summary,
    training_rows,
)
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequence import with_running_aggregate
from wakeline.sources.scratch import materialize

INPUT_COLUMNS = ("sog", "cog", "navigational_status")
HORIZON = timedelta(hours=2)
FEATURES = ("to_go_m", "speed", "alignment", "minutes_at_this_speed", "status")


def build_arrival_examples(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Return at-sea fixes whose vessel reaches a port within `HORIZON`, labelled with the port and arrival time."""
    at_port = F.col("port_id").isNotNull()
    arrival = F.when(
        at_port, F.struct(F.col("produced_at").alias("arrived_at"), "port_id")
    )
    with_next_arrival = with_running_aggregate(
        with_port(fixes, ports),
        VESSEL_KEY,
        "produced_at",
        "landfall",
        F.min,
        arrival,
        backwards=True,
    )
    return (
        with_next_arrival.filter(
            ~at_port & is_within_interval("produced_at", "landfall.arrived_at", HORIZON)
        )
        .select(*fixes.columns, "landfall.*")
        .withColumn("actual_minutes", seconds_between("produced_at", "arrived_at") / 60)
    )


def with_features(examples: DataFrame, ports: DataFrame) -> DataFrame:
    """Add features for each fix relative to its destination `port_id`, using no data from after the fix."""
    destinations = ports.select(
        "port_id",
        *(
            F.col(name).alias(f"port_{name}")
            for name in ("latitude", "longitude", "radius_m")
        ),
    )
    remaining_m = distance_m(point_from_columns(), point_from_columns("port_")) - F.col(
        "port_radius_m"
    )
    speed = F.col("sog")
    features = {
        "to_go_m": remaining_m,
        "speed": speed,
        "alignment": F.when(
            speed >= IDLE_BELOW_KN,
            F.cos(
                F.radians(
                    bearing(point_from_columns(), point_from_columns("port_"))
                    - F.col("cog")
                )
            ),
        ),
        "minutes_at_this_speed": F.when(
            speed >= IDLE_BELOW_KN, remaining_m / (speed * KNOT_M_PER_S * 60)
        ),
        "status": F.col("navigational_status"),
    }
    joined = lookup_join(examples, destinations, ["port_id"], spread_by=["produced_at"])
    return joined.select(
        *examples.columns,
        *(sanitize_feature(features[name]).alias(name) for name in FEATURES),
    )


def train(examples: DataFrame, model_dir: str) -> PipelineModel | None:
    """Fit a random forest regressor and save it to `model_dir`. Return None if `examples` is empty."""
    with training_rows(examples.select(*FEATURES, "actual_minutes")) as train_df:
        if train_df is None:
            return None
        regressor = RandomForestRegressor(
            labelCol="actual_minutes",
            numTrees=8,
            maxDepth=7,
            maxBins=64,
            minInstancesPerNode=10,
            featureSubsetStrategy="0.8",
            seed=SEED,
        )
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                regressor,
            ]
        ).fit(train_df)
    model.save(f"{model_dir}/model")
    return model


def predict(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_minutes`, falling back to half the horizon if `model` is None."""
    if model is None:
        return examples.withColumn("predicted_minutes", F.lit(HORIZON / MINUTE / 2))
    return model.transform(examples).withColumnRenamed(
        "prediction", "predicted_minutes"
    )


def train_and_predict_arrivals(
    fixes: DataFrame, ports: DataFrame, train_until: datetime, model_dir: str
) -> TrainingResult:
    """Train on arrivals before `train_until`, save the model to `model_dir`, and predict for fixes from then on."""
    examples = materialize(with_features(build_arrival_examples(fixes, ports), ports))
    train_df = examples.filter(F.col("arrived_at") < timestamp_lit(train_until))
    predictions = predict(
        examples.filter(F.col("produced_at") >= timestamp_lit(train_until)),
        train(train_df, model_dir),
    ).select("user_id", "produced_at", "port_id", "actual_minutes", "predicted_minutes")
    actual = F.col("actual_minutes")
    train_stats = summary(
        train_df,
        training_cases=F.count("*"),
        training_median=F.percentile_approx(actual, 0.5),
    )
    test_metrics = summary(
        predictions,
        test_cases=F.count("*"),
        mean_error_minutes=F.avg(F.abs(actual - F.col("predicted_minutes"))),
        baseline_error_minutes=F.avg(
            F.abs(actual - F.lit(train_stats["training_median"]))
        ),
    )
    return report(predictions, train_stats | test_metrics, model_dir)
