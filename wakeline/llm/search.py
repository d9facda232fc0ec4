"""Exact top-k search by inner product, with one k-d tree per shard.

Each tree uses median splits and stores a tight bounding box per node. The best corner of a box gives an upper bound on
the score of its points, so each query visits nodes best-first and stops when all remaining bounds are below its k-th
score (analogous to the negated k-th distance in nearest-neighbour search). Each block of queries searches one shard
first, then passes its k-th scores to the other shards as thresholds. Those shards can prune immediately and return
only candidates that could still enter the top k.
"""

import io
import math
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import counts_to_offsets
from wakeline.llm.vectors import (
    as_matrix,
    required_tree_depth,
    is_finite,
    build_median_splits,
)
from wakeline.sources.scratch import materialize

_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max
_MAX_BUFFER_VALUES = 1 << 21
_RESULT_SCHEMA = "number bigint, id bigint, vector array<bigint>, block bigint, ids array<bigint>, scores array<bigint>"


class KdTree(NamedTuple):
    """Per-node bounding boxes (`low`, `high`) and padded per-leaf `points` and `ids`; `filled` marks valid slots."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    ids: np.ndarray
    filled: np.ndarray


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null unless all components are finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k_search(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = 1 << 20,
    leaf_points: int = 64,
) -> DataFrame:
    """Return the top `k` items by inner product for each query: `query_id`, 1-based `rank`, item id and `score`.

    Vectors hold integers (see `quantize`), so scores are exact. Ties are broken by the smaller id. Items with the
    query's id are excluded, and fewer than `k` rows are returned if there are too few items. Each shard and each query
    block holds about `shard_values` components. Both are hash-partitioned so that identical vectors don't cause skew.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped. Duplicate items are ranked
    separately, and duplicate queries each get their own results. The result is empty if either input is empty, and
    other columns are ignored. Raises `OverflowError` if the vector norms are large enough that a score might overflow
    64 bits.
    """
    items, queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (items, queries)
    )
    (item_count, item_dims), (query_count, query_dims) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (items, queries)
    )
    _validate_vector_norms(items, queries)
    dimensions = max(item_dims or 1, query_dims or 1)
    num_shards, num_blocks = (
        max(1, math.ceil(n * dimensions / shard_values))
        for n in (item_count, query_count)
    )

    def build_shard_tree(key: tuple, shard: pa.Table) -> pa.Table:
        tree = build_tree(
            shard["id"].to_numpy(),
            as_matrix(shard["vector"], dimensions, np.int64),
            leaf_points,
        )
        np.savez(buffer := io.BytesIO(), **tree._asdict())
        return pa.table({"shard": [key[0].as_py()], "tree": [buffer.getvalue()]})

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        ids = scores = np.zeros((block.num_rows, 0), np.int64)
        if block.num_rows and shard.num_rows:
            tree = KdTree(**np.load(io.BytesIO(shard["tree"][0].as_py())))
            vectors = as_matrix(block["vector"], dimensions, np.int64)
            ids, scores = search_tree(
                tree, vectors, block["id"].to_numpy(), block["floor"].to_numpy(), k
            )
        is_hit = scores > _NO_SCORE
        offsets = counts_to_offsets(is_hit.sum(axis=1)).astype(np.int32)
        hit_columns = {
            name: pa.ListArray.from_arrays(offsets, arr[is_hit])
            for name, arr in (("ids", ids), ("scores", scores))
        }
        return pa.table(
            {name: block[name] for name in ("number", "id", "vector", "block")}
            | hit_columns
        )

    def search_cogroups(
        routed_queries: DataFrame, shard_replicas: DataFrame
    ) -> DataFrame:
        cogrouped = routed_queries.groupBy("shard", "block").cogroup(
            shard_replicas.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)

    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(num_shards))
    )
    trees = materialize(
        sharded_items.groupBy("shard").applyInArrow(
            build_shard_tree, "shard bigint, tree binary"
        )
    )
    shard_replicas = trees.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    )
    is_first_shard = F.col("shard") == F.col("block") % num_shards

    indexed_queries = materialize(
        queries.withColumn("number", F.monotonically_increasing_id())
    )
    routed_queries = indexed_queries.withColumn(
        "block", F.pmod(F.xxhash64("number"), F.lit(num_blocks))
    )
    routed_queries = routed_queries.withColumns(
        {"shard": F.col("block") % num_shards, "floor": F.lit(_NO_SCORE)}
    )
    first_pass = materialize(
        search_cogroups(routed_queries, shard_replicas.filter(is_first_shard))
    )

    kth_score = F.coalesce(F.get("scores", k - 1), F.lit(_NO_SCORE)).alias("floor")
    all_shards = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_shards - 1))
    ).alias("shard")
    routed_queries = first_pass.select(
        "number", "id", "vector", "block", kth_score, all_shards
    ).filter(~is_first_shard)
    second_pass = search_cogroups(
        routed_queries, shard_replicas.filter(~is_first_shard)
    )

    hits = first_pass.union(second_pass).select(
        "number", "id", F.inline(F.arrays_zip("ids", "scores"))
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("scores"), "ids")
    )
    ranked = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select(
        F.col("id").alias("query_id"),
        "rank",
        F.col("ids").alias(id_col),
        F.col("scores").alias("score"),
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return df.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _validate_vector_norms(items: DataFrame, queries: DataFrame) -> None:
    """Raise `OverflowError` if the product of an item norm and a query norm, which bounds their score, is too large.

    Checks the two largest norms per side, because the largest on both may share an id and self-matches are excluded.
    """
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    largest_norms = (
        df.groupBy("id")
        .agg(F.max(norm).alias("length"))
        .orderBy(F.desc("length"))
        .take(2)
        for df in (items, queries)
    )
    for item, query in product(*largest_norms):
        if item.id != query.id and item.length * query.length >= 9.2e18:
            raise OverflowError(
                f"The score of item {item.id} for query {query.id} may not fit 64 bits"
            )


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_points: int) -> KdTree:
    _, _, order, offsets = build_median_splits(
        points, required_tree_depth(len(points), max(leaf_points, 2))
    )
    leaf_sizes = np.diff(offsets)
    slots = np.arange(leaf_sizes.max())
    point_indices = order[
        offsets[:-1, None] + np.minimum(slots, leaf_sizes[:, None] - 1)
    ]
    leaves = points.astype(np.min_scalar_type(-int(np.abs(points).max()) - 1))[
        point_indices
    ]
    lows = [leaves.min(axis=1)]
    highs = [leaves.max(axis=1)]
    while len(lows[0]) > 1:
        lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
        highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
    return KdTree(
        np.concatenate(lows),
        np.concatenate(highs),
        leaves,
        ids[point_indices],
        slots < leaf_sizes[:, None],
    )


def search_tree(
    tree: KdTree,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top `k` points that meet its threshold in `min_scores`."""
    batch_size = max(1, _MAX_BUFFER_VALUES // max(tree.points[0].size, len(tree.low)))
    batches = [
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ]
    ids, scores = zip(
        *(
            _best_first_search(tree, vectors[b], query_ids[b], min_scores[b], k)
            for b in batches
        )
    )
    return np.concatenate(ids), np.concatenate(scores)


def _best_first_search(
    tree: KdTree,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized best-first search in lockstep, with one row of `frontier` as each query's priority queue."""
    first_leaf = len(tree.points) - 1
    best_ids = np.full((len(vectors), k), _NO_ID)
    best_scores = np.full((len(vectors), k), _NO_SCORE)
    frontier = np.full((len(vectors), len(tree.low)), -np.inf)
    frontier[:, 0] = np.inf
    active = np.arange(len(vectors))
    thresholds = min_scores.copy()
    while len(active):
        node = frontier.argmax(axis=1)[active]
        should_visit = frontier[active, node] >= thresholds[active]
        active = active[should_visit]
        node = node[should_visit]
        frontier[active, node] = -np.inf

        query = active[node < first_leaf]
        parent = node[node < first_leaf]
        for child in (2 * parent + 1, 2 * parent + 2):
            bound_terms = np.where(
                vectors[query] > 0, tree.high[child], tree.low[child]
            ) * vectors[query].astype(float)
            # The margin covers floating-point rounding error, which only occurs for products above 2 ** 53.
            frontier[query, child] = bound_terms.sum(axis=1) + 1e-12 * np.abs(
                bound_terms
            ).sum(axis=1)

        query = active[node >= first_leaf]
        leaf = node[node >= first_leaf] - first_leaf
        scores = np.einsum("qpd,qd->qp", tree.points[leaf], vectors[query])
        eligible = (
            tree.filled[leaf]
            & (tree.ids[leaf] != query_ids[query, None])
            & (scores >= thresholds[query, None])
        )
        has_hits = eligible.any(axis=1)
        query = query[has_hits]
        leaf = leaf[has_hits]
        eligible = eligible[has_hits]
        scores = scores[has_hits]
        scores = np.hstack([best_scores[query], np.where(eligible, scores, _NO_SCORE)])
        ids = np.hstack([best_ids[query], tree.ids[leaf]])
        top_k = np.lexsort((ids, -scores), axis=1)[:, :k]
        best_ids[query], best_scores[query] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        thresholds[query] = np.maximum(thresholds[query], best_scores[query, -1])
    return best_ids, best_scores
