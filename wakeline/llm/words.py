"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python loop."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_buffers,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    slices_by_cost,
)

# Bytes of text that a task processes at a time, which bounds the size of its temporary arrays.
SLICE_BYTES = 1 << 20

_LOW_BYTES = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def clean_text(column: str) -> Column:
    """Normalize text for all operators: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes` each, without splitting any text."""
    return slices_by_cost(pc.binary_length(texts).to_numpy() + 16, target_bytes)


class Words(NamedTuple):
    """Tokenized texts, stored as spans of one buffer. Text `i` has the words in `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        return counts_to_run_ids(np.diff(self.offsets))

    def strings(self) -> pa.Array:
        word_bytes = self.data[concat_ranges(self.starts, self.lengths)]
        return binary_array(word_bytes, counts_to_offsets(self.lengths)).view(
            pa.string()
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return _hash_spans(self.data, self.starts, lengths)


def split_words(texts: pa.Array, digits: bool = True) -> Words:
    """Tokenize texts in any script into lowercase runs of letters, combining marks and, optionally, digits."""
    separators = r"[^\x00-\x7f\pL\pM\pN]+" if digits else r"[^\x00-\x7f\pL\pM]+"
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), separators, " "
    )
    data, text_offsets = binary_buffers(pc.binary_join_element_wise(cleaned, "", " "))
    is_word_byte = np.arange(256) >= 128
    is_word_byte[list((string.ascii_lowercase + string.digits * digits).encode())] = (
        True
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = boundaries[::2]
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash strings with the same hash function as `Words.hashes`."""
    data, offsets = binary_buffers(values)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte blocks, using a strided view that exposes a uint64 at every byte offset."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, counts)
        block_idx = concat_ranges(np.ones_like(counts), counts)
        tail = (
            blocks[starts[span_idx] + 8 * block_idx]
            & _LOW_BYTES[np.minimum(lengths[span_idx] - 8 * block_idx, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(counts)[:-1],
        )
    return hashes
