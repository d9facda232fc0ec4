"""NumPy and Arrow helpers for the few steps that no built-in expression can state."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from wakeline.functions.geo import EARTH_RADIUS_M


def haversine_m(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Great-circle distances between arrays of positions."""
    north = np.sin(np.radians(lat_b - lat_a) / 2)
    east = np.sin(np.radians(lon_b - lon_a) / 2)
    haversine = (
        north * north
        + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * east * east
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def iter_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Gather a task's batches into tables of about `rows` rows, which bounds the memory that it needs."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def iter_group_aligned_chunks(
    batches: Iterator[pa.RecordBatch], rows: int, keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Like `in_chunks`, for batches sorted by `keys`. The last group of a chunk is carried over to the next."""
    held = []
    for chunk in iter_chunks(batches, rows):
        chunk = pa.concat_tables([*held, chunk])
        last_group = np.flatnonzero(is_group_start(chunk, keys))[-1]
        if last_group:
            yield chunk.slice(0, last_group)
        held = [chunk.slice(last_group)]
    yield from held


def is_group_start(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """True on the first row and wherever one of the `keys` changes."""
    return np.logical_or.reduce([differs_from_previous(rows[key]) for key in keys])


def differs_from_previous(column: pa.ChunkedArray) -> np.ndarray:
    """True on the first row and wherever the value changes."""
    codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0
