"""Executor-side helpers for sketching and aligning word shingles.

The similarity of two texts is the sequence identity of the optimal alignment of their shingles: matched columns divided
by total columns, allowing only insertions and deletions. For order-preserving edits, this equals the Jaccard similarity
of the shingles. Reordering passages lowers it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    run_bounds,
    slices_by_cost,
)
from wakeline.llm.words import split_words, text_slices

_STRIP_ROWS = 2048
_MAX_BUFFER_VALUES = 1 << 20


def shingle_sequences(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes in order. A text shorter than a shingle gets one, or none if it has no words."""
    for chunk in text_slices(texts):
        words = split_words(texts[chunk])
        lengths = np.diff(words.offsets)
        starts = words.offsets[:-1] + np.arange(len(lengths)) * words_per_shingle
        padded_hashes = np.zeros(
            words.offsets[-1] + (len(lengths) + 1) * words_per_shingle, np.uint64
        )
        padded_hashes[concat_ranges(starts, lengths)] = words.hashes()
        shingles = np.zeros(len(padded_hashes) - words_per_shingle, np.uint64)
        for offset in range(words_per_shingle):
            shingles = (
                shingles + padded_hashes[offset : offset + len(shingles)]
            ) * GOLDEN_GAMMA
        shingles = mix64(shingles)
        for start, length in zip(starts.tolist(), lengths.tolist()):
            yield shingles[
                start : start + max(length - words_per_shingle + 1, min(length, 1))
            ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Mix each shingle's occurrence index into its hash so that repeated shingles are distinct."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    bounds = run_bounds(sorted_shingles)
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.repeat(bounds[:-1], np.diff(bounds))
    return shingles + mix64(occurrence)


def ordered_minima(labelled: np.ndarray, multipliers: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the `k` smallest labelled shingles under each hash function, in text order."""
    if len(labelled) <= k:
        return np.broadcast_to(
            np.minimum(np.arange(k), len(labelled) - 1), (len(multipliers), k)
        )
    values = (labelled >> np.uint64(32)).astype(np.uint32)
    step = max(1, _MAX_BUFFER_VALUES // len(labelled))
    min_positions = [
        np.argpartition(
            multipliers[start : start + step, None] * values, k - 1, axis=1
        )[:, :k].copy()
        for start in range(0, len(multipliers), step)
    ]
    return np.sort(np.concatenate(min_positions), axis=1)


def build_parity_map(labelled: np.ndarray, bits_per_shingle: int) -> bytes:
    """Build a bitmap in which each shingle toggles the bit it hashes to.

    The size is a power of two with at least `bits_per_shingle` bits per shingle. The Hamming distance between two maps
    is a lower bound on the number of unshared shingles, even after XOR-folding the larger map in half. This prunes most
    dissimilar pairs with no false negatives.
    """
    bit_counts = np.zeros(
        max(64, 1 << (bits_per_shingle * len(labelled) - 1).bit_length()), np.uint8
    )
    np.add.at(
        bit_counts,
        (labelled & np.uint64(len(bit_counts) - 1)).view(np.int64),
        np.uint8(1),
    )
    return np.packbits(bit_counts & 1).tobytes()


def min_required_matches(length_a, length_b, threshold: float):
    """Return the minimum number of shingles an alignment must match to reach `threshold`."""
    return np.ceil(threshold * (length_a + length_b) / (1 + threshold) - 1e-9).astype(
        np.int64
    )


def iter_candidate_pairs(
    candidate_starts: np.ndarray,
    candidate_ends: np.ndarray,
    lengths: np.ndarray,
    parity_maps: np.ndarray,
    offsets: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (a, b, margin) for the pairs of texts that could reach `threshold`.

    Text `i` is compared with the texts in `range(candidate_starts[i], candidate_ends[i])`. The margin is the fraction
    of the allowed distance left after subtracting the Hamming distance between the parity maps. The parity map of text
    `i` is `parity_maps[offsets[i]:offsets[i + 1]]`, in 64-bit words.
    """
    sizes = np.diff(offsets)
    largest_first = np.argsort(-sizes, kind="stable")
    rank = np.argsort(largest_first)
    folded_by_size, size = {}, int(sizes.max())
    folded = np.zeros((0, 2 * size), np.uint64)
    while size >= sizes.min():
        indices = largest_first[sizes[largest_first] == size]
        folded = np.concatenate(
            [
                folded[:, :size] ^ folded[:, size:],
                parity_maps[offsets[indices, None] + np.arange(size)],
            ]
        )
        folded_by_size[size], size = folded, size // 2

    num_candidates = candidate_ends - candidate_starts
    for chunk in slices_by_cost(num_candidates * (sizes + 8), _MAX_BUFFER_VALUES):
        a = np.repeat(np.arange(chunk.start, chunk.stop), num_candidates[chunk])
        b = concat_ranges(candidate_starts[chunk], num_candidates[chunk])
        max_distance = (
            lengths[a]
            + lengths[b]
            - 2 * min_required_matches(lengths[a], lengths[b], threshold)
        )
        common_size = np.where(
            np.abs(lengths[a] - lengths[b]) <= max_distance,
            np.minimum(sizes[a], sizes[b]),
            0,
        )
        for size, folded in folded_by_size.items():
            pairs = np.flatnonzero(common_size == size)
            distance = np.bitwise_count(
                folded[rank[a[pairs]]] ^ folded[rank[b[pairs]]]
            ).sum(axis=1, dtype=np.int64)
            is_candidate = distance <= max_distance[pairs]
            pairs = pairs[is_candidate]
            yield a[pairs], b[pairs], 1 - distance[is_candidate] / np.maximum(
                max_distance[pairs], 1
            )


def meets_similarity_threshold(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity of two shingle sequences is at least `threshold`."""
    min_matches = int(min_required_matches(len(a), len(b), threshold))
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    if min(len(a), len(b)) < min_matches:
        return False
    return (
        np.array_equal(a, b)
        or banded_lcs_length(a.tolist(), b.tolist(), min_matches) >= min_matches
    )


def banded_lcs_length(a: list[int], b: list[int], min_matches: int) -> int:
    """Return the longest common subsequence length if it is at least `min_matches`, otherwise a value below that.

    A qualifying alignment skips at most `len(a) - min_matches` rows and `len(b) - min_matches` columns, so it stays in
    a band around the diagonal. The band is computed in strips of rows with a bit-parallel algorithm that uses one bit
    per row (Hyyrö, AWOCA 2004).
    """
    carries, matches = bytearray(len(b)), 0
    for start in range(0, len(a), _STRIP_ROWS):
        strip = a[start : start + _STRIP_ROWS]
        match_masks: dict[int, int] = {}
        for row, shingle in enumerate(strip):
            match_masks[shingle] = match_masks.get(shingle, 0) | 1 << row
        strip_mask = unmatched = (1 << len(strip)) - 1
        for column in range(
            max(0, start - (len(a) - min_matches)),
            min(len(b), start + len(strip) + len(b) - min_matches),
        ):
            match_bits = unmatched & match_masks.get(b[column], 0)
            total = unmatched + match_bits + carries[column]
            carries[column] = total >> len(strip)
            unmatched = (total | (unmatched - match_bits)) & strip_mask
        matches += len(strip) - unmatched.bit_count()
    return matches
