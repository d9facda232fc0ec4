"""NumPy and Arrow steps that several operators run inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + count)` for each start and count."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins, and where the last one ends."""
    if not len(values):
        return np.zeros(1, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    bounds = run_bounds(values)
    return values[bounds[:-1]], np.diff(bounds)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of integers between `bounds`; 0 for an empty one."""
    return np.diff(counts_to_offsets(values)[bounds])


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most `budget`, or else hold a single element."""
    total, start = counts_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(total, total[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_evenly(count: int, most: int) -> list[tuple[int, int]]:
    """The starts and ends of the fewest equally long parts of `count` elements that have at most `most` each."""
    parts = -(-count // most)
    return [
        (count * part // parts, count * (part + 1) // parts) for part in range(parts)
    ]


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and where each value begins in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each range of elements of `data`."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One list for each range of `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the borders of batches that are sorted by an integer `key`, so that none runs through a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group = run_bounds(batch[key].to_numpy())[-2]
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each value of an integer `key` by which the batches are sorted."""
    for groups in align_batches_to_groups(batches, key):
        for start, end in pairwise(run_bounds(groups[key].to_numpy())):
            yield groups[start:end]
