"""Resample sources to target weights by Poisson replication, using only built-in DataFrame functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.frames import unwrap_columns, wrap_columns
from wakeline.llm.repeats import replicate_rows, salt_duplicate_rows
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Upsample or downsample each source to its target share of the text, then shuffle the documents.

    A source's target share is its entry in `weights` (0 if missing), normalized over the sources present. Without
    `weights`, it is proportional to size ** `smoothing`: 1 keeps the original mix and 0 weights all sources equally.
    Size is the text length in bytes, plus one per document. The expected output size is `epochs` times the input size.

    Each document's copy count is Poisson distributed with its source's `rate` as the mean. It is drawn by inverse CDF
    sampling from a hash of the id, text and `seed`, so task retries are deterministic. Copies are partitioned and
    sorted by a second hash, `shuffle_key`, which gives a uniform global shuffle without a sampling pass.
    Adds `target_share`, `rate`, `copy` (1-based) and `shuffle_key`, overwriting existing columns with those names.

    A null source is treated as its own source, null text as empty, and null ids are hashed normally. Duplicate rows are
    sampled independently, so a source meets its target regardless of duplicates. Replication of a document with a high
    rate is spread across tasks. Returns no rows if the input is empty or all weights are zero.
    """
    if epochs <= 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs must be positive and no weight negative")
    text = F.coalesce(F.col(text_col), F.lit(""))
    wrapped_df = wrap_columns(
        docs,
        id=F.col(id_col),
        source=F.struct(F.col(source_col).cast("string").alias("name")),
        size=F.octet_length(text) + 1,
        draw=F.xxhash64(F.lit(seed), F.col(id_col), text),
    )
    rates_df = materialize(
        _with_poisson_cdf(
            _compute_sampling_rates(wrapped_df, weights, smoothing, epochs)
        )
    )
    max_copies = (
        rates_df.agg(F.max(F.col("fewest") + F.size("cumulative"))).first()[0] or 0
    )
    joined_df = lookup_join(
        salt_duplicate_rows(wrapped_df.drop("size")),
        rates_df,
        ["source"],
        spread_by=["draw"],
    )

    uniform_sample = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    num_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda cdf_value: cdf_value <= uniform_sample)
    )
    copies_df = replicate_rows(
        joined_df.select(
            "row", "target_share", "rate", "draw", num_copies.alias("count")
        ),
        "copy",
        max_copies,
    )
    copies_df = copies_df.select(
        "row",
        "target_share",
        "rate",
        "copy",
        F.xxhash64("draw", "copy").alias("shuffle_key"),
    )
    shuffled_df = copies_df.repartition("shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )
    return unwrap_columns(
        shuffled_df,
        **{
            name: F.col(name)
            for name in ("target_share", "rate", "copy", "shuffle_key")
        },
    )


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    smoothing: float,
    epochs: float,
) -> DataFrame:
    weight = (
        F.col("size") ** smoothing
        if weights is None
        else _look_up_weight(F.col("source.name"), weights)
    )
    sources_df = materialize(
        df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1)
    rate = share * epochs * (total_size or 0) / F.col("size")
    return sources_df.filter(F.col("weight") > 0).select(
        "source", share.alias("target_share"), rate.alias("rate")
    )


def _look_up_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    weight_exprs = (
        F.when(source.eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _with_poisson_cdf(rates_df: DataFrame) -> DataFrame:
    """Add `cumulative`, an array of Poisson CDF values for the counts starting at `fewest`.

    Counts more than nine standard deviations from the mean have negligible probability at double precision. The PMF is
    computed from the ratio of consecutive terms, rate / count, to avoid factorial overflow and exp(-rate) underflow.
    """
    rate, count = F.col("rate"), F.col("count")
    min_count = F.greatest(F.floor(rate - 9 * F.sqrt(rate)), F.lit(0))
    max_count = F.ceil(rate + 9 * F.sqrt(rate) + 15)
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rates_df.withColumn("count", F.explode(F.sequence(min_count, max_count)))
        .withColumn(
            "mass",
            F.exp(
                F.sum(F.when(count > min_count, F.log(rate / count)).otherwise(0)).over(
                    running_window
                )
            ),
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "target_share", "rate")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("cumulative")).alias("cumulative"),
        )
    )
