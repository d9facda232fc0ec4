"""Near-duplicate detection with Order MinHash (Marçais et al., Bioinformatics 2019), verified by banded alignment.

1. Remove exact duplicates and compute several sketches per distinct text. A sketch is a few of the text's smallest
   occurrence-labelled shingles, in text order. Texts with the same sketch fall into the same LSH bucket.
2. Within each bucket, generate candidate pairs from different clusters, filtered by length and parity map.
3. Align the candidate pairs and merge the clusters of those that meet the similarity threshold.

Steps 2 and 3 run for up to three passes. The first two pick one candidate per text, which resolves a large group of
duplicates in linear time. The last aligns every remaining pair that passes a much finer parity map filter. The result
is the same as aligning all pairs in every bucket, without capping bucket size or requiring a bucket to fit in one task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm import order_minhash
from wakeline.llm.arrays import (
    binary_buffers,
    mix64,
    counts_to_offsets,
    run_bounds,
    align_batches_to_groups,
)
from wakeline.llm.frames import unwrap_columns, wrap_columns
from wakeline.llm.words import clean_text
from wakeline.operators.graph import connected_components
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# Parity map bits per shingle: coarse for all texts, fine for the few that reach the last pass.
_COARSE_BITS, _FINE_BITS = 2, 64

# The first pass picks the highest node id with at least this margin, so duplicates converge on the same candidate.
_SAFE_MARGIN = 0.2

_PAIRS_PER_TASK = 20_000


class NearDuplicateConfig(NamedTuple):
    """Configuration for near-duplicate detection.

    A pair with similarity s shares at least one sketch with probability 1 - (1 - s ** sampled) ** sketches. With the
    defaults, the false negative rate for long texts exactly at the threshold is below one in a million. Buckets are
    split into blocks of about `block_texts` texts, and a task compares two blocks at a time.
    """

    words_per_shingle: int = 5
    threshold: float = 0.8
    sampled: int = 4
    sketches: int = 32
    block_texts: int = 512
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id`, the smallest id among transitively similar texts, and `kept`, which is true for that document.

    Words are lower-cased runs of letters and digits. Similarity is defined in `order_minhash` and uses the full text.
    Null text is treated as empty, and texts with no words match only exact duplicates. Null ids sort last.
    Duplicate rows are all returned with the same result. Existing `class_id` and `kept` columns are overwritten.
    Empty input returns no rows.
    """
    clustered_df = _assign_clusters(docs, config, id_col, text_col)
    return unwrap_columns(clustered_df, class_id=F.col("class_id"), kept=F.col("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row per cluster from `cluster_near_duplicates`, even if the input has duplicate rows."""
    canonical_df = _assign_clusters(docs, config, id_col, text_col).filter("kept")
    singleton_df = canonical_df.filter(F.col("keeper").isNull())
    clustered_df = canonical_df.filter(F.col("keeper").isNotNull())
    return unwrap_columns(
        singleton_df.unionByName(clustered_df.dropDuplicates(["digest"]))
    )


def _assign_clusters(
    docs: DataFrame, config: NearDuplicateConfig, id_col: str, text_col: str
) -> DataFrame:
    text = clean_text(text_col)
    wrapped_df = wrap_columns(
        docs, id=F.col(id_col), text=text, digest=F.unhex(F.sha2(text, 256))
    )
    sketches_df = materialize(
        _compute_sketches(wrapped_df.select("id", "digest", "text"), config)
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("rows"),
            F.first("sketch").alias("sketch"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "id",
            "rows",
            "sketch.*",
        )
    )
    members_df = (
        sketches_df.select("node", "digest", "id", "rows")
        .join(
            _find_similarity_components(wrapped_df, sketches_df, config), "node", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select("digest", "id", F.coalesce("component", "node").alias("component"))
    )
    members_df = materialize(members_df)
    min_member = F.min(F.struct(F.col("id").isNull(), "id", "digest")).alias("first")
    canonical_df = (
        members_df.groupBy("component")
        .agg(min_member)
        .select("component", F.col("first").alias("keeper"))
    )
    mapping_df = lookup_join(
        members_df, canonical_df, ["component"], spread_by=["digest"]
    ).select("digest", "keeper")
    joined_df = lookup_join(
        wrapped_df.drop("text"),
        materialize(mapping_df),
        ["digest"],
        "left",
        spread_by=["id"],
    )
    is_canonical = F.col("keeper.id").eqNullSafe(F.col("id")) & (
        F.col("keeper.digest") == F.col("digest")
    )
    return joined_df.withColumns(
        {
            "class_id": F.coalesce("keeper.id", "id"),
            "kept": F.col("keeper").isNull() | is_canonical,
        }
    )


def _compute_sketches(texts_df: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Replace `text` with a `sketch` struct of `length` (shingle count), `buckets` (LSH keys) and a `parity` map."""
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(
        1 << 32, size=config.sketches, dtype=np.uint32
    ) | np.uint32(1)

    @F.arrow_udf("length bigint, buckets array<bigint>, parity binary")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        lengths = np.zeros(len(texts), np.int64)
        parity_maps = [b""] * len(texts)
        samples = np.zeros((len(texts), config.sketches, config.sampled), np.uint64)
        for row, shingles in enumerate(
            order_minhash.shingle_sequences(texts, config.words_per_shingle)
        ):
            if len(shingles):
                labelled = order_minhash.label_occurrences(shingles)
                samples[row] = shingles[
                    order_minhash.ordered_minima(labelled, multipliers, config.sampled)
                ]
                lengths[row], parity_maps[row] = len(
                    shingles
                ), order_minhash.build_parity_map(labelled, _COARSE_BITS)
        bucket_keys = multipliers.astype(np.uint64)
        for position in range(config.sampled):
            bucket_keys = mix64(bucket_keys + samples[lengths > 0, :, position])
        offsets = counts_to_offsets((lengths > 0) * config.sketches).astype(np.int32)
        buckets = pa.ListArray.from_arrays(offsets, bucket_keys.ravel().view(np.int64))
        fields = [pa.array(lengths), buckets, pa.array(parity_maps, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["length", "buckets", "parity"])

    return texts_df.withColumn("sketch", compute_sketch("text")).drop("text")


def _find_similarity_components(
    docs: DataFrame, sketches_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the connected `component` of each text (`node`) that has a near-duplicate."""
    entries_df = sketches_df.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets_df = materialize(
        entries_df.groupBy("bucket").count().filter(F.col("count") > 1).drop("count")
    )
    candidates_df = materialize(
        lookup_join(
            entries_df, shared_buckets_df, ["bucket"], "left_semi", spread_by=["node"]
        )
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(sketches_df.select("node", "digest", "length", "parity"), "node")
    )
    texts_df = lookup_join(
        docs.select("id", "digest", "text"),
        candidates_df.select("digest", "node"),
        ["digest"],
        spread_by=["id"],
    )
    texts_df = materialize(texts_df.select("node", "text").dropDuplicates(["node"]))

    edges_df = sketches_df.select(
        F.col("node").alias("a"), F.col("node").alias("b")
    ).limit(0)
    components_df = edges_df.toDF("node", "component")
    for pass_idx, margin_cap in enumerate((_SAFE_MARGIN, 1.0, None)):
        members_df = candidates_df.join(components_df, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        tiles_df = _tiles(members_df, config.block_texts, all_tiles=pass_idx > 0)
        pairs_df = materialize(
            _generate_candidate_pairs(tiles_df, config.threshold, margin_cap)
        )
        if pairs_df.isEmpty() and pass_idx > 0:
            break
        paired_texts_df = materialize(
            texts_df.join(
                pairs_df.select(F.explode(F.array("a", "b")).alias("node")),
                "node",
                "left_semi",
            )
        )
        verified_df = materialize(
            _verify_candidate_pairs(pairs_df, paired_texts_df, config)
        )
        if not verified_df.isEmpty():
            edges_df = edges_df.union(verified_df)
            components_df = connected_components(edges_df)
        if pass_idx == 1:
            # This pass covered every tile, so unpaired texts have no candidates left and can be dropped.
            candidates_df = materialize(
                candidates_df.drop("parity").join(
                    _compute_fine_parity_maps(paired_texts_df, config), "node"
                )
            )
    return components_df


def _compute_fine_parity_maps(
    texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    @F.arrow_udf("binary")
    def compute_parity(texts: pa.Array) -> pa.Array:
        labelled = map(
            order_minhash.label_occurrences,
            order_minhash.shingle_sequences(texts, config.words_per_shingle),
        )
        return pa.array(
            [
                order_minhash.build_parity_map(shingles, _FINE_BITS)
                for shingles in labelled
            ],
            pa.binary(),
        )

    return texts_df.select("node", compute_parity("text").alias("parity"))


def _tiles(members_df: DataFrame, block_size: int, all_tiles: bool) -> DataFrame:
    """Split multi-cluster buckets into blocks and replicate each member to every `tile` (block pair) it belongs to.

    A bucket's largest cluster gets dedicated blocks, which do not need to be compared with each other. Unless
    `all_tiles` is set, the remaining blocks are compared only with those, which keeps the work linear.
    """
    entries_df = members_df.select(
        "node", "component", "length", "parity", F.explode("buckets").alias("bucket")
    )
    multi_cluster_buckets_df = (
        entries_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("texts"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .filter(F.col("texts") > F.col("largest.count"))
        .select(
            "bucket",
            F.col("largest.component").alias("largest"),
            F.ceil((F.col("texts") - F.col("largest.count")) / block_size).alias(
                "minor_blocks"
            ),
            F.ceil(F.col("largest.count") / block_size).alias("major_blocks"),
        )
    )
    num_minor = F.col("minor_blocks")
    num_major = F.col("major_blocks")
    in_largest_cluster = F.col("component") == F.col("largest")
    entry_hash = F.xxhash64("node", "bucket")
    block = F.when(
        in_largest_cluster, num_minor + F.pmod(entry_hash, num_major)
    ).otherwise(F.pmod(entry_hash, num_minor))
    other_blocks = F.when(
        in_largest_cluster, F.sequence(F.lit(0), num_minor - 1)
    ).otherwise(
        F.sequence(F.lit(0) if all_tiles else num_minor, num_minor + num_major - 1)
    )
    tile = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return (
        lookup_join(
            entries_df,
            materialize(multi_cluster_buckets_df),
            ["bucket"],
            spread_by=["node"],
        )
        .select("*", block.alias("block"), F.explode(other_blocks).alias("other"))
        .filter(F.col("block") != F.col("other"))
        .select(tile.alias("tile"), "node", "component", "length", "parity")
    )


def _generate_candidate_pairs(
    tiles_df: DataFrame, threshold: float, margin_cap: float | None
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) of texts from different clusters.

    If `margin_cap` is None, return all pairs. Otherwise pick the candidate with the largest margin for each text,
    capping margins at `margin_cap` and breaking ties by highest node id.
    """

    def generate_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            tile, node, component, length = (
                batch[name].to_numpy()
                for name in ("tile", "node", "component", "length")
            )
            tile_bounds = run_bounds(tile)
            cluster_bounds = np.union1d(tile_bounds, run_bounds(component))
            cluster_end, tile_end = (
                np.repeat(bounds[1:], np.diff(bounds))
                for bounds in (cluster_bounds, tile_bounds)
            )
            data, bounds = binary_buffers(batch["parity"])
            node_order = np.argsort(node)
            rank = np.argsort(node_order)
            best_key = np.full(len(node), -1)
            parity_maps = data.copy().view(np.uint64)
            for a, b, margin in order_minhash.iter_candidate_pairs(
                cluster_end, tile_end, length, parity_maps, bounds // 8, threshold
            ):
                margin_pct = (100 * np.minimum(margin, margin_cap or 1)).astype(
                    np.int64
                )
                if margin_cap:
                    np.maximum.at(best_key, a, margin_pct * len(node) + rank[b])
                    np.maximum.at(best_key, b, margin_pct * len(node) + rank[a])
                elif len(a):
                    yield pa.record_batch(
                        {"a": node[a], "b": node[b], "percent": margin_pct}
                    )
            margin_pct, best_rank = np.divmod(best_key[best_key >= 0], len(node))
            yield pa.record_batch(
                {
                    "a": node[best_key >= 0],
                    "b": node[node_order[best_rank]],
                    "percent": margin_pct,
                }
            )

    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "component")
    pairs_df = sorted_df.mapInArrow(generate_tile_pairs, "a long, b long, percent long")
    if margin_cap:
        pairs_df = pairs_df.groupBy("a").agg(
            F.max(F.struct("percent", "b"))["b"].alias("b")
        )
    return pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. A text may be in many pairs, so the joins salt hot keys."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = (
                order_minhash.shingle_sequences(
                    batch[f"text_{side}"], config.words_per_shingle
                )
                for side in "ab"
            )
            is_similar = [
                order_minhash.meets_similarity_threshold(a, b, config.threshold)
                for a, b in zip(*shingles)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    # Repartition explicitly: AQE would size partitions by these narrow id rows rather than by the texts joined to them.
    pairs_df = pairs_df.repartition(
        max(
            pairs_df.sparkSession.sparkContext.defaultParallelism,
            pairs_df.count() // _PAIRS_PER_TASK,
        )
    )
    for side, other_side in ("ab", "ba"):
        pairs_df = lookup_join(
            pairs_df,
            texts_df.toDF(side, f"text_{side}"),
            [side],
            spread_by=[other_side],
        )
    return pairs_df.mapInArrow(filter_similar_pairs, "a long, b long")
