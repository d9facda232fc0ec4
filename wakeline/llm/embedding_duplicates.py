"""Find near-duplicate embeddings with an exact subspace similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity at least t are within squared distance 2 - 2t. A random rotation spreads that
distance evenly over the coordinates, which are then split into blocks. A matching pair cannot exceed its proportional
share of the distance in every block, so a range join in each low-dimensional block finds it at least once.

Each block's subspace is partitioned into cells. A task joins a pair of cells (a tile), receiving from each only the
vectors within range of the other. It verifies candidates on the full vectors and counts each pair in the first block
that finds it. Tasks emit only counts and a spanning forest, never the pairs themselves.

When vectors are so uniformly distributed that cells prune few candidates, they are hash-partitioned into tiles once,
and each tile runs the range joins for all blocks. Both strategies give the same result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import counts_to_offsets, concat_ranges, slices_by_cost
from wakeline.llm.frames import unwrap_columns, wrap_columns
from wakeline.llm.vectors import (
    Splits,
    as_matrix,
    required_tree_depth,
    is_finite,
    build_median_splits,
)
from wakeline.operators.graph import connected_components, union_sets
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialize

# Maximum vector components sampled to choose cell boundaries. Boundaries affect load balancing, never the result.
SAMPLE_VALUES = 1 << 21

_ALL_BLOCKS = -1
_LINKS_SCHEMA = "a long, b long, links long"
_LEAF_POINTS = 128
_MAX_BUFFER_VALUES = 1 << 21

# Rounding tolerance for range checks, which run in single precision.
_MARGIN = 1e-5


class Subspaces(NamedTuple):
    """Rotated subspaces. Block `i` spans coordinates `bounds[i]:bounds[i + 1]` with squared radius `budgets[i]`."""

    rotation: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = as_matrix(vectors, len(self.rotation), np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix

    def project(self, unit_vectors: np.ndarray, block: int) -> np.ndarray:
        return (
            unit_vectors @ self.rotation[:, self.bounds[block] : self.bounds[block + 1]]
        ).astype(np.float32)


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.9,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dimensions: int = 8,
    cell_values: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Link all rows with cosine similarity at least `threshold` and add `n_links`, `component_id` and `kept`.

    `n_links` counts the other directly linked rows, `component_id` is the minimum id in the connected component, and
    `kept` is true when that is the row's own id. Identical vectors are deduplicated before the join. Each task holds
    about twice `cell_values` vector components.

    Vectors that are null, zero or contain a null or non-finite value are never linked. Shorter vectors are
    zero-padded. Duplicate rows link to each other, and null ids sort last. Existing columns with the output names are
    overwritten, and empty input produces an empty result.
    """
    vector = F.col(vector_col)
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    wrapped = wrap_columns(df, id=F.col(id_col), vector=F.when(is_valid, vector))
    points = materialize(
        wrapped.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    spaces = _build_subspaces(dimensions or 1, block_dimensions, threshold, seed)
    tiles = _tiles(
        points.drop("id"), n_points, spaces, max(2, cell_values // len(spaces.rotation))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        block = tile["block"][0].as_py()
        vectors = spaces.units(tile["vector"])
        blocks = range(len(spaces.budgets)) if block == _ALL_BLOCKS else [block]
        return pa.concat_tables(
            _join_tile(tile, vectors, block_id, spaces, threshold)
            for block_id in blocks
        )

    # Set the partition count explicitly: AQE would size partitions by input vectors rather than candidate pairs.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ("block", "first", "second")
    edges = materialize(
        tiles.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(join_tile, _LINKS_SCHEMA)
    )
    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = materialize(
        points.join(
            link_counts.join(connected_components(edges), "node"), "node", "left"
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .select(
            "vector",
            "id",
            "n_links",
            F.coalesce("component", "node").alias("component"),
        )
    )
    min_ids = linked.groupBy("component").agg(F.min("id").alias("smallest"))
    assignments = lookup_join(linked, min_ids, ["component"], spread_by=["id"]).select(
        "vector", "n_links", "smallest"
    )
    joined = lookup_join(
        wrapped, materialize(assignments), ["vector"], "left", spread_by=["id"]
    )
    component_id = F.coalesce("smallest", "id")
    return unwrap_columns(
        joined,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )


def _build_subspaces(
    dimensions: int, block_dimensions: int, threshold: float, seed: int
) -> Subspaces:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    bounds = (
        np.linspace(0, dimensions, -(-dimensions // block_dimensions) + 1)
        .round()
        .astype(int)
    )
    return Subspaces(
        rotation, bounds, (2 - 2 * threshold) * np.diff(bounds) / dimensions + 1e-12
    )


def _tiles(
    points: DataFrame, n_points: int, spaces: Subspaces, points_per_cell: int
) -> DataFrame:
    """Replicate each point, per `block`, to the tiles (`first`, `second`) that pair its bucket with one in range.

    Cell sizes are counted over all points, and skewed cells are salted into multiple hash buckets.
    """
    blocks = range(len(spaces.budgets))
    sample_size = max(2, SAMPLE_VALUES // len(spaces.rotation))
    sample = np.zeros((0, len(spaces.rotation)))
    if n_points > points_per_cell:
        sample_df = points.filter(
            F.pmod(F.xxhash64("vector"), F.lit(n_points)) < sample_size
        ).limit(2 * sample_size)
        sample = spaces.units(sample_df.select("vector").toArrow()["vector"])
    depth = min(
        required_tree_depth(n_points, points_per_cell),
        required_tree_depth(len(sample), 16),
    )
    trees = [
        build_median_splits(spaces.project(sample, block), depth)._replace(order=None)
        for block in blocks
    ]
    probe = sample[:256]
    n_uniform_buckets = -(-n_points // points_per_cell)
    hits = (
        _cells_in_range(
            trees[block], spaces.project(probe, block), spaces.budgets[block]
        )
        for block in blocks
    )
    if n_uniform_buckets * len(probe) <= sum(len(point) for point, _ in hits):
        return _build_uniform_tiles(points, max(n_uniform_buckets, 1))

    def count_cell_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = spaces.units(batch["vector"])
            for block in blocks:
                cell, n = np.unique(
                    _assign_cells(trees[block], spaces.project(vectors, block)),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"block": np.full(len(cell), block), "cell": cell, "n": n}
                )

    cell_sizes = np.zeros((len(blocks), 1 << depth), np.int64)
    counts = (
        points.mapInArrow(count_cell_points, "block long, cell long, n long")
        .groupBy("block", "cell")
        .sum("n")
    )
    for block, cell, n in counts.collect():
        cell_sizes[block, cell] = n
    n_buckets = np.maximum(1, np.ceil(cell_sizes / (1.25 * points_per_cell))).astype(
        np.int64
    )

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_cost(
                np.full(batch.num_rows, n_buckets.sum(axis=1).max()),
                _MAX_BUFFER_VALUES // 64,
            ):
                chunk = batch[rows]
                vectors = spaces.units(chunk["vector"])
                salt = chunk["draw"].to_numpy()
                for block in blocks:
                    projected = spaces.project(vectors, block)
                    offsets = counts_to_offsets(n_buckets[block])
                    assigned_cell = _assign_cells(trees[block], projected)
                    point, cell = _cells_in_range(
                        trees[block], projected, spaces.budgets[block] + _MARGIN
                    )
                    point, other_bucket = np.repeat(
                        point, n_buckets[block][cell]
                    ), concat_ranges(offsets[cell], n_buckets[block][cell])
                    bucket = (
                        offsets[assigned_cell] + salt % n_buckets[block][assigned_cell]
                    )[point]
                    tile_keys = {
                        "block": np.full(len(bucket), block),
                        "first": np.minimum(bucket, other_bucket),
                        "second": np.maximum(bucket, other_bucket),
                    }
                    payload = {
                        name: chunk[name].take(point)
                        for name in ("node", "copies", "vector")
                    }
                    yield pa.record_batch(
                        tile_keys | {"in_first": bucket <= other_bucket} | payload
                    )

    vector_type = points.schema["vector"].dataType.simpleString()
    schema = f"block long, first long, second long, in_first boolean, node long, copies long, vector {vector_type}"
    return points.withColumn("draw", F.xxhash64("node")).mapInArrow(
        assign_tiles, schema
    )


def _build_uniform_tiles(points: DataFrame, n_buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("node"), F.lit(n_buckets))
    other_bucket = F.col("other")
    return points.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    ).select(
        F.lit(_ALL_BLOCKS).alias("block"),
        F.least(bucket, other_bucket).alias("first"),
        F.greatest(bucket, other_bucket).alias("second"),
        (bucket <= other_bucket).alias("in_first"),
        *points.columns,
    )


def _assign_cells(tree: Splits, points: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), np.int64)
    for _ in range(len(tree.cut).bit_length()):
        node = (
            2 * node
            + 1
            + (points[np.arange(len(points)), tree.axis[node]] >= tree.cut[node])
        )
    return node - len(tree.cut)


def _cells_in_range(
    tree: Splits, points: np.ndarray, sq_radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, cell) index pairs where the cell is within squared distance `sq_radius` of the point."""
    point = np.arange(len(points))
    node = np.zeros(len(points), np.int64)
    sq_dists = np.zeros_like(points)
    for _ in range(len(tree.cut).bit_length()):
        delta = points[point, tree.axis[node]] - tree.cut[node]
        far_sq_dists = sq_dists.copy()
        far_sq_dists[np.arange(len(node)), tree.axis[node]] = delta**2
        in_range = far_sq_dists.sum(axis=1) <= sq_radius
        is_right = delta >= 0
        point = np.concatenate([point, point[in_range]])
        sq_dists = np.concatenate([sq_dists, far_sq_dists[in_range]])
        node = np.concatenate(
            [2 * node + 1 + is_right, (2 * node + 2 - is_right)[in_range]]
        )
    return point, node - len(tree.cut)


def _join_tile(
    tile: pa.Table, vectors: np.ndarray, block: int, spaces: Subspaces, threshold: float
) -> pa.Table:
    """Return the node `a`, its union-find root `b` and its `links` count for each point linked by this tile."""
    node, copies, in_first = (
        tile[name].to_numpy() for name in ("node", "copies", "in_first")
    )
    right = None if tile["first"][0] == tile["second"][0] else np.flatnonzero(~in_first)
    prev_coords = vectors @ spaces.rotation[:, : spaces.bounds[block]]
    link_counts = np.zeros(len(node), np.int64)
    root = np.arange(len(node))
    candidates = _range_join(
        spaces.project(vectors, block),
        np.flatnonzero(in_first),
        right,
        spaces.budgets[block] + _MARGIN,
    )
    for batch_a, batch_b in candidates:
        for chunk in slices_by_cost(
            np.full(len(batch_a), vectors.shape[1]), _MAX_BUFFER_VALUES
        ):
            a, b = batch_a[chunk], batch_b[chunk]
            is_similar = np.einsum("pd,pd->p", vectors[a], vectors[b]) >= threshold
            a, b = a[is_similar], b[is_similar]
            sq_diffs = (
                (vectors[a] - vectors[b])
                @ spaces.rotation[:, spaces.bounds[block] : spaces.bounds[block + 1]]
            ) ** 2
            is_first_match = sq_diffs.sum(axis=1) <= spaces.budgets[block]
            if block:
                prev_sq_dists = np.add.reduceat(
                    (prev_coords[a] - prev_coords[b]) ** 2,
                    spaces.bounds[:block],
                    axis=1,
                )
                is_first_match &= (prev_sq_dists > spaces.budgets[:block]).all(axis=1)
            a, b = a[is_first_match], b[is_first_match]
            np.add.at(
                link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
            )
            root = union_sets(root, a, b)
    is_linked = link_counts > 0
    return pa.table(
        {
            "a": node[is_linked],
            "b": node[root[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def _range_join(
    points: np.ndarray, left: np.ndarray, right: np.ndarray | None, sq_radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `left` and `right` index pairs within squared distance `sq_radius`. Self-join `left` if `right` is None.

    The left points are split into k-d tree leaves, each compared only with points in range of its bounding box.
    """
    if not len(left):
        return
    _, _, order, bounds = build_median_splits(
        points[left], required_tree_depth(len(left), _LEAF_POINTS)
    )
    left = left[order]
    half_sq_norms = 0.5 * (points**2).sum(axis=1)
    targets = left if right is None else right
    augmented = np.vstack([points[targets].T, -half_sq_norms[targets]])
    for start, end in zip(bounds, bounds[1:]):
        leaf = points[left[start:end]]
        offset = start if right is None else 0
        coords = augmented[:-1, offset:]
        deltas = coords - coords.clip(
            leaf.min(axis=0)[:, None], leaf.max(axis=0)[:, None]
        )
        candidates = offset + np.flatnonzero(
            np.einsum("dp,dp->p", deltas, deltas) <= sq_radius
        )
        scores = (
            np.column_stack([leaf, np.ones(len(leaf), np.float32)])
            @ augmented[:, candidates]
        )
        hits = np.flatnonzero(
            scores
            >= (half_sq_norms[left[start:end], None] - sq_radius / 2).astype(np.float32)
        )
        a = start + hits // max(len(candidates), 1)
        b = candidates[hits % max(len(candidates), 1)]
        if right is None:
            a, b = a[a < b], b[a < b]
        yield left[a], targets[b]
