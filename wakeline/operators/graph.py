"""Connected components and PageRank over edge tables."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.batches import iter_chunks
from wakeline.operators.joins import fits_broadcast, lookup_join
from wakeline.sources.scratch import materialize

# Maximum number of edges that a task holds in memory at a time.
CHUNK_EDGES = 1_000_000

_ROUNDS_PER_CHECKPOINT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (`a`, `b`) with its `component`, identified by a member node.

    Each iteration contracts every node into a representative and keeps only the edges between different
    representatives. Tasks run union-find on their own chunk of edges, so nearby ids merge immediately.
    Representatives are chosen by a reseeded hash each iteration, so any graph, even one long chain, converges
    in logarithmically many iterations (Bögeholz, Brand and Todor, ICDE 2020). Once the remaining
    edges fit in one chunk, a final iteration resolves them without a shuffle.
    """
    edges = materialize(edges.select("a", "b"))
    contractions = []
    for iteration in count():
        if edges.count() <= CHUNK_EDGES:
            contractions.append(
                materialize(
                    _contract_edge_chunks(edges.coalesce(1), iteration).drop("draw")
                )
            )
            break
        local_labels = _contract_edge_chunks(
            edges.repartitionByRange("a", "b"), iteration
        )
        contractions.append(
            materialize(
                local_labels.groupBy("node").agg(
                    F.min_by("component", "draw").alias("component")
                )
            )
        )
        for endpoint in ("a", "b"):
            node_mapping = contractions[-1].toDF(endpoint, "_merged")
            edges = (
                edges.join(node_mapping, endpoint)
                .withColumn(endpoint, F.col("_merged"))
                .drop("_merged")
            )
        edges = materialize(edges.filter(F.col("a") != F.col("b")).distinct())

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction,
            labels.toDF("component", "_final"),
            ["component"],
            "left",
            spread_by=["node"],
        )
        labels = materialize(
            joined.select("node", F.coalesce("_final", "component").alias("component"))
        )
    return labels


def _contract_edge_chunks(edges: DataFrame, iteration: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    chunk_size = CHUNK_EDGES

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_size):
            yield from _merge_chunk(chunk).to_batches()

    hash_cols = (
        F.xxhash64(endpoint, F.lit(iteration)).alias(f"draw_{endpoint}")
        for endpoint in ("a", "b")
    )
    return edges.select("a", "b", *hash_cols).mapInArrow(
        merge_chunks, f"node {node_type}, component {node_type}, draw bigint"
    )


def _merge_chunk(edges: pa.Table) -> pa.Table:
    """Map each node to the node with the smallest hash (`draw`) in its connected component within this chunk."""
    endpoints = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
    hashes = np.concatenate([edges["draw_a"], edges["draw_b"]])
    hash_order = np.argsort(hashes)
    encoded = endpoints.take(hash_order).combine_chunks().dictionary_encode()
    nodes = encoded.dictionary
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[hash_order] = encoded.indices
    node_hashes = np.empty(len(nodes), dtype=np.int64)
    node_hashes[codes] = hashes

    roots = union_sets(np.arange(len(nodes)), *np.split(codes, 2))
    return pa.table(
        {"node": nodes, "component": nodes.take(roots), "draw": node_hashes[roots]}
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each `a`, `b` pair. `roots` and the result map each element to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` after `num_iterations` over `edges` (`source`, `target`, `weight`).

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. The uniform part of
    the score is stored in an extra row for a virtual node with a null id. This makes each iteration a
    single join and sum, with no global total to collect in between.
    """
    uniform_weight = 1 / max(nodes.count(), 1)
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = edges.join(out_weights, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("weight"),
    )
    teleport_transitions = (
        nodes.select(F.col("node").alias("source"))
        .join(out_weights, "source", "left")
        .select(
            "source",
            virtual_node,
            F.when(F.col("outgoing").isNull(), uniform_weight).otherwise(
                (1 - damping) * uniform_weight
            ),
        )
    )
    node_transitions = edge_transitions.union(teleport_transitions)
    virtual_transitions = (
        node_transitions.groupBy("target")
        .agg(F.sum("weight").alias("weight"))
        .select(virtual_node, "target", "weight")
    )
    transitions = materialize(node_transitions.union(virtual_transitions))
    if fits_broadcast(transitions):
        transitions = F.broadcast(transitions)

    def propagate_scores(scores: DataFrame, weighted_edges: DataFrame) -> DataFrame:
        joined = scores.join(weighted_edges, F.col("node").eqNullSafe(F.col("source")))
        return joined.groupBy(F.col("target").alias("node")).agg(
            F.sum(F.col("score") * F.col("weight")).alias("score")
        )

    scores = nodes.sparkSession.range(1).select(
        virtual_node.alias("node"), F.lit(uniform_weight).alias("score")
    )
    for iteration in range(1, num_iterations + 1):
        scores = propagate_scores(scores, transitions)
        if iteration % _ROUNDS_PER_CHECKPOINT == 0:
            scores = materialize(scores)

    score_sources = F.explode(F.array("node", virtual_node)).alias("source")
    return propagate_scores(
        scores,
        nodes.select(
            score_sources, F.col("node").alias("target"), F.lit(1.0).alias("weight")
        ),
    )
