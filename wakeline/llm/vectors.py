"""Shared helpers for embedding operators: vector validation, matrix conversion and median splits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.arrays import counts_to_run_ids, concat_ranges


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype: type
) -> np.ndarray:
    """Convert to a matrix with one row per vector, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dimensions).all():
        return values.astype(dtype).reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), dimensions), dtype)
    matrix[
        counts_to_run_ids(lengths), concat_ranges(np.zeros_like(lengths), lengths)
    ] = values
    return matrix


class Splits(NamedTuple):
    """A complete binary tree in which node `i` splits at `cut[i]` along `axis[i]` into children `2i + 1` and `2i + 2`.

    Leaf `j` holds the points `order[bounds[j]:bounds[j + 1]]`.
    """

    axis: np.ndarray
    cut: np.ndarray
    order: np.ndarray
    bounds: np.ndarray


def required_tree_depth(num_points: int, leaf_points: int) -> int:
    """Return the minimum tree depth at which no leaf holds more than `leaf_points` points."""
    return (max(num_points - 1, 0) // leaf_points).bit_length()


def build_median_splits(points: np.ndarray, depth: int) -> Splits:
    """Partition the points to `depth` levels, splitting each node at the median of its highest-variance axis."""
    order = np.arange(len(points))
    offsets = [0, len(points)]
    axes = []
    split_values = []
    for _ in range(depth):
        next_offsets = [0]
        for start, end in zip(offsets, offsets[1:]):
            indices = order[start:end]
            mid = (end - start) // 2
            axes.append(int(points[indices].var(axis=0).argmax()))
            indices[:] = indices[np.argpartition(points[indices, axes[-1]], mid)]
            split_values.append(points[indices[mid], axes[-1]])
            next_offsets += [start + mid, end]
        offsets = next_offsets
    return Splits(
        np.array(axes, np.int64),
        np.array(split_values, points.dtype),
        order,
        np.array(offsets),
    )
