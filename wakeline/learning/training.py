"""Shared utilities for holdout splitting, reproducible training, and persisting models and metrics."""

import json
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import clamp
from wakeline.sources.files import Folder
from wakeline.sources.scratch import cached

logger = logging.getLogger(__name__)

SEED = 7

# Sentinel below all valid values, so that tree models can split off missing values.
MISSING_VALUE = -1e9

_ROWS_PER_PARTITION = 25_000
_MAX_PARTITIONS = 20_000


class TrainingResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    scores: dict[str, float | None]


def is_held_out() -> Column:
    """Flag about 30% of vessels as held out, by last id digit. Splitting by vessel keeps each track in one split."""
    return F.substring("user_id", -1, 1).isin("0", "1", "2")


def sanitize_feature(value: Column) -> Column:
    """Make a feature finite and non-null, and round it so that summation order does not affect the result."""
    clamped = clamp(
        F.nanvl(value.cast("double"), F.lit(None)), MISSING_VALUE, -MISSING_VALUE
    )
    return F.coalesce(F.rint(clamped * 1e4) / 1e4, F.lit(MISSING_VALUE))


def cruising_speed(moving_speed: Column) -> Column:
    """Aggregate to a mean weighted towards high speeds, which is less sensitive to an outlier than the maximum."""
    return F.try_divide(F.sum(F.pow(moving_speed, 4)), F.sum(F.pow(moving_speed, 3)))


@contextmanager
def training_rows(rows: DataFrame) -> Iterator[DataFrame | None]:
    """Yield `rows` cached in a deterministic, value-based order for reproducible training, or None if empty."""
    row_count = rows.count()
    if not row_count:
        yield None
        return
    num_partitions = min(math.ceil(row_count / _ROWS_PER_PARTITION), _MAX_PARTITIONS)
    with cached(
        rows.repartition(num_partitions).sortWithinPartitions(*rows.columns)
    ) as sorted_rows:
        yield sorted_rows


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str, **forest_params
) -> PipelineModel | None:
    """Fit a random forest to predict `label` and save it to `model_dir`. Return None if `examples` is empty."""
    with training_rows(
        examples.select(
            *feature_cols, F.col("label").cast("string").alias("label_text")
        )
    ) as rows:
        if rows is None:
            return None
        # handleInvalid="keep" adds an extra class, so the forest can be fitted even with one distinct label.
        indexer = StringIndexer(
            inputCol="label_text",
            outputCol="label_no",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        indexer_model = indexer.fit(rows)
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            RandomForestClassifier(
                labelCol="label_no",
                probabilityCol="",
                rawPredictionCol="",
                seed=SEED,
                **forest_params,
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=indexer_model.labelsArray[0],
            ),
        ]
        model = Pipeline(stages=stages).fit(indexer_model.transform(rows))
    model.save(f"{model_dir}/model")
    return model


def classify(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the `predicted` label as a string column, which is null if `model` is None."""
    return (
        model.transform(rows)
        if model
        else rows.withColumn("predicted", F.lit(None).cast("string"))
    )


def load_model(model_dir: str) -> PipelineModel:
    """Load the random forest pipeline saved in `model_dir`."""
    return PipelineModel.load(f"{model_dir}/model")


def evaluate_classifier(
    predictions: DataFrame, prediction_col: str
) -> dict[str, float | None]:
    """Compute accuracy on labelled held-out rows for the model and for the majority training class baseline."""
    label_counts = (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count_if(~F.col("held_out")).alias("trained_on"),
            F.count_if("held_out").alias("tested_on"),
            F.count_if(
                F.col("held_out") & (F.col("label") == F.col(prediction_col))
            ).alias("right"),
        )
    )
    return summary(
        label_counts,
        training_rows=F.sum("trained_on"),
        held_out_rows=F.sum("tested_on"),
        accuracy=F.try_divide(F.sum("right"), F.sum("tested_on")),
        baseline_accuracy=F.try_divide(
            F.max_by("tested_on", F.struct("trained_on", "label")), F.sum("tested_on")
        ),
    )


def summary(rows: DataFrame, **aggregates: Column) -> dict[str, float | None]:
    """Compute the named aggregates over all `rows` and collect them into a dict."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .collect()[0]
        .asDict()
    )


def report(
    predictions: DataFrame, metrics: dict[str, float | None], model_dir: str
) -> TrainingResult:
    """Log a model's metrics, write them to `scores.json` in `model_dir`, and return them with the predictions."""
    logger.info("Scores of %s: %s", model_dir, metrics)
    if not Folder(predictions.sparkSession, model_dir).publish_text(
        "scores.json", json.dumps(metrics, indent=1)
    ):
        raise FileExistsError(f"{model_dir} already holds a model's scores")
    return TrainingResult(predictions, metrics)
