"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, Digital Investigation 2006).

A rolling hash of the last seven bytes triggers a chunk boundary about once every *block size* bytes, and each chunk
adds one character to a signature. An edit changes only the characters of the affected chunks, so the signatures of
similar texts have a small edit distance. A fingerprint, `size:signature:signature`, holds the signatures for one block
size and for twice that size, so texts of somewhat different lengths can be compared.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import binary_array, binary_buffers, mix64, counts_to_offsets
from wakeline.llm.words import clean_text, text_slices

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3

# Target chunk count: use the smallest block size that is expected to produce at most this many chunks.
CHUNKS = 64

# Signatures must share a substring of this length to count as related, since a fifth of any two align by chance.
MIN_COMMON_SUBSTRING = 4

_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)

# At level k the block size is MIN_BLOCK_SIZE << k, and a hash below the level's threshold marks a chunk boundary.
_LEVELS = 48
_BOUNDARY_THRESHOLDS = np.array(
    [(1 << 64) // (MIN_BLOCK_SIZE << level) for level in range(_LEVELS)], np.uint64
)

# The block size may be lowered by up to this many levels when a repetitive text produces too few chunks.
_SPARE_LEVELS = 2
_SCAN_BYTES = 1 << 16


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text as `output_col`. Fingerprints are at most about 270 characters long.

    Identical texts get identical fingerprints regardless of partitioning. Null text is treated as empty. All rows are
    preserved, including duplicates, and empty input gives empty output. An existing `output_col` is replaced.
    """

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        arrays = (
            _compute_fingerprints(texts[batch_slice])
            for batch_slice in text_slices(texts)
        )
        return pa.concat_arrays([pa.array([], pa.string()), *arrays])

    return docs.withColumn(output_col, fingerprint(clean_text(text_col)))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return 1 minus the normalized edit distance between two fingerprints, over their common block sizes.

    Identical fingerprints score 1. Fingerprints with no common block size, or no common substring of at least
    `MIN_COMMON_SUBSTRING` characters, score 0. The result is null if either input is null.
    """

    @F.arrow_udf("double")
    def compare(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, first_batch.to_pylist(), second_batch.to_pylist()),
            pa.float64(),
        )

    return compare(first, second)


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    # Left-pad each text with zero bytes so that its first windows don't overlap the previous text.
    data, offsets = binary_buffers(
        pc.binary_join_element_wise("\0" * WINDOW_BYTES, texts.cast(pa.string()), "")
    )
    starts = offsets[:-1] + WINDOW_BYTES
    ends = offsets[1:]
    initial_level = np.searchsorted(
        CHUNKS * MIN_BLOCK_SIZE << np.arange(_LEVELS), ends - starts
    )
    min_level = np.maximum(initial_level - _SPARE_LEVELS, 0)
    text_idx, max_levels, prefix_sums = _find_chunk_boundaries(
        data, starts, ends, _BOUNDARY_THRESHOLDS[min_level]
    )

    level_counts = np.bincount(
        text_idx * (_LEVELS + 1) + max_levels, minlength=len(texts) * (_LEVELS + 1)
    ).reshape(len(texts), -1)
    chunk_counts = np.cumsum(level_counts[:, ::-1], axis=1)[:, ::-1]
    level = np.clip(
        (chunk_counts >= CHUNKS // 4).sum(axis=1) - 1, min_level, initial_level
    )
    level = np.clip((chunk_counts > 2 * CHUNKS).sum(axis=1), level, _LEVELS - 1)

    def build_signatures(levels: np.ndarray) -> pa.Array:
        selected = np.flatnonzero(max_levels >= levels[text_idx])
        hashes = mix64(
            np.diff(prefix_sums[selected], prepend=np.uint64(0))
            + levels[text_idx[selected]].astype(np.uint64)
        )
        chars = _BASE64_ALPHABET[hashes >> np.uint64(58)]
        return binary_array(
            chars,
            counts_to_offsets(np.bincount(text_idx[selected], minlength=len(texts))),
        ).view(pa.string())

    block_sizes = pa.array(MIN_BLOCK_SIZE << level).cast(pa.string())
    return pc.binary_join_element_wise(
        block_sizes, build_signatures(level), build_signatures(level + 1), ":"
    )


def _find_chunk_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate boundary's text index, the highest level at which it applies, and its hash prefix sum.

    A chunk's hash is the difference of two prefix sums. The last byte of a text is a boundary at every level.
    """
    uint64_view = np.ndarray(len(data) - WINDOW_BYTES, "<u8", data, strides=(1,))
    segment_starts = np.column_stack([starts - WINDOW_BYTES, starts]).ravel()
    segment_thresholds = np.column_stack(
        [np.zeros_like(thresholds), thresholds]
    ).ravel()
    last_positions = (ends - 1)[ends > starts]
    running_sum = np.zeros(1, np.uint64)
    candidates = [(np.zeros(0, np.int64), running_sum[:0], running_sum[:0])]
    for start, stop in pairwise(
        [*range(WINDOW_BYTES, len(data), _SCAN_BYTES), len(data)]
    ):
        byte_thresholds = np.repeat(
            segment_thresholds,
            np.diff(np.clip(segment_starts, start, stop), append=stop),
        )
        windows = uint64_view[start - WINDOW_BYTES : stop - WINDOW_BYTES] >> np.uint64(
            8
        )
        hashes = mix64(~windows) * (byte_thresholds > 0)
        is_boundary = hashes < byte_thresholds
        is_boundary[
            last_positions[(start <= last_positions) & (last_positions < stop)] - start
        ] = True
        prefix_sums = np.cumsum(hashes)
        boundary_idx = np.flatnonzero(is_boundary)
        candidates.append(
            (
                start + boundary_idx,
                hashes[boundary_idx],
                prefix_sums[boundary_idx] + running_sum,
            )
        )
        running_sum = running_sum + prefix_sums[-1:]
    positions, hashes, prefix_sums = map(np.concatenate, zip(*candidates))
    text_idx = np.searchsorted(ends, positions, "right")
    max_levels = (
        _LEVELS - 1 - np.searchsorted(_BOUNDARY_THRESHOLDS[::-1], hashes, "right")
    )
    return (
        text_idx,
        np.where(positions == ends[text_idx] - 1, _LEVELS, max_levels),
        prefix_sums,
    )


def _compute_similarity(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    first_sigs = _parse_fingerprint(first)
    second_sigs = _parse_fingerprint(second)
    pairs = [
        (first_sigs[size], second_sigs[size])
        for size in first_sigs.keys() & second_sigs.keys()
    ]
    if not any(
        a[i : i + MIN_COMMON_SUBSTRING] in b
        for a, b in pairs
        for i in range(len(a) - MIN_COMMON_SUBSTRING + 1)
    ):
        return 0.0
    return 1 - sum(_edit_distance(a, b) for a, b in pairs) / sum(
        len(a) + len(b) for a, b in pairs
    )


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _edit_distance(a: str, b: str) -> int:
    """Return the insertion/deletion distance using bit-parallel LCS, with each DP column packed into one integer."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    column = full_mask = (1 << len(a)) - 1
    for char in b:
        matches = column & char_masks.get(char, 0)
        column = ((column + matches) | (column - matches)) & full_mask
    return len(b) - len(a) + 2 * column.bit_count()
