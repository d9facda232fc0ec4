"""Unsupervised clustering of vessels by speed profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.codes import IDLE_BELOW_KN
from wakeline.learning.training import (
    SEED,
    TrainingResult,
    sanitize_feature,
    report,
    summary,
    training_rows,
)
from wakeline.sources.scratch import materialize

FEATURES = ("mean_speed", "speed_sd", "idle_share")

_MIN_SPEED_SAMPLES = 10
_KMEANS_RUNS = 5

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_SPREAD_EPSILON = 1e-9


def build_speed_profiles(reports: DataFrame) -> DataFrame:
    """Compute the speed mean, standard deviation and idle fraction for each vessel with enough speed samples."""
    speed = F.col("sog")
    profiles = reports.groupBy("user_id").agg(
        F.count(speed).alias("speeds"),
        F.avg(speed).alias("mean_speed"),
        F.stddev_pop(speed).alias("speed_sd"),
        F.avg((speed < IDLE_BELOW_KN).cast("int")).alias("idle_share"),
    )
    return profiles.filter(F.col("speeds") >= _MIN_SPEED_SAMPLES).drop("speeds")


def cluster_vessels(
    reports: DataFrame, model_dir: str, num_clusters: int = 6
) -> TrainingResult:
    """Run k-means on standardised speed profiles and save the centroids, in original units, to `model_dir`."""
    profiles = materialize(build_speed_profiles(reports))
    stats = summary(
        profiles,
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"sd_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    stddevs = {
        name: stddev if (stddev := stats[f"sd_{name}"] or 0) > _SPREAD_EPSILON else 0
        for name in FEATURES
    }
    standardised = [
        (
            sanitize_feature((F.col(name) - stats[f"mean_{name}"]) / stddev)
            if stddev
            else F.lit(0.0)
        )
        for name, stddev in stddevs.items()
    ]
    points = profiles.withColumn("point", F.array(*standardised))
    feature_vector = array_to_vector(F.col("point"))

    with training_rows(points.select("point")) as train_df:
        if train_df is None:
            return report(
                profiles.withColumn("cluster_no", F.lit(0)), {"vessels": 0}, model_dir
            )
        # K-means can produce an empty cluster; retrying with a different seed usually resolves it.
        for attempt in range(_KMEANS_RUNS):
            kmeans = KMeans(
                k=num_clusters,
                maxIter=100,
                tol=1e-3,
                initSteps=3,
                predictionCol="cluster_no",
                seed=SEED + attempt,
            )
            model = kmeans.fit(train_df.select(feature_vector.alias("features")))
            cluster_sizes = model.summary.clusterSizes[: len(model.clusterCenters())]
            if all(cluster_sizes):
                break

    centroids = [
        (
            cluster_no,
            size,
            *(
                stats[f"mean_{name}"] + stddevs[name] * float(value)
                for name, value in zip(FEATURES, centroid, strict=True)
            ),
        )
        for cluster_no, (size, centroid) in enumerate(
            zip(cluster_sizes, model.clusterCenters(), strict=True)
        )
    ]
    schema = "cluster_no int, vessels bigint, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    reports.sparkSession.createDataFrame(centroids, schema).coalesce(1).write.parquet(
        f"{model_dir}/centres"
    )

    total_sum_of_squares = sum(cluster_sizes) * sum(map(bool, stddevs.values()))
    metrics = {
        "vessels": sum(cluster_sizes),
        "unexplained_share": (
            model.summary.trainingCost / total_sum_of_squares
            if total_sum_of_squares
            else 0.0
        ),
    }
    return report(
        model.transform(points.withColumn("features", feature_vector)).select(
            *profiles.columns, "cluster_no"
        ),
        metrics,
        model_dir,
    )
