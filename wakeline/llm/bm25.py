"""BM25 scoring over one shard of an inverted index at a time, using corpus-wide statistics.

A query is a full document, in which each distinct word counts once.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.arrays import (
    binary_array,
    binary_buffers,
    split_evenly,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_bounds,
    slices_by_cost,
    unique_counts,
)
from wakeline.llm.words import split_words, text_slices

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Output schema of `compute_term_stats`. The binary columns hold little-endian unsigned 32-bit integers.
TERM_STATS_SCHEMA = "words long, commonest long, terms binary, frequencies binary"

# Terms are 32-bit hashes of words. Their document frequencies are counted in this many hash buckets.
NUM_HASH_BUCKETS = 1 << 22
_BUCKETS_PER_ROW = 1 << 16

# Traversing one posting costs about as much as this many cells of a matrix product.
_CELLS_PER_POSTING = 300
_POSTINGS_AT_ONCE = 1 << 17
_DENSE_TERMS_AT_ONCE = 2048
_TEXTS_PER_TILE, _POSTINGS_PER_STRIP = 1024, 8

# A term is infrequent in a block if it occurs in at most this fraction of the queries.
_FEW_QUERIES = 0.02


def compute_term_stats(texts: pa.Array) -> pa.RecordBatch:
    """Return each text's number of `words`, most frequent term (`commonest`), distinct `terms` and `frequencies`."""
    batches = []
    for row_slice in text_slices(texts):
        words = split_words(texts[row_slice])
        pairs, term_freqs = unique_counts(
            words.text_numbers() << 32
            | (words.hashes() >> np.uint64(32)).view(np.int64)
        )
        doc_idx = pairs >> 32
        terms = pairs.astype("<u4")
        top_terms = np.zeros(len(words.offsets) - 1, np.int64)
        np.maximum.at(top_terms, doc_idx, term_freqs << 32 | terms)
        bounds = counts_to_offsets(np.bincount(doc_idx, minlength=len(top_terms)))
        packed_columns = {
            "terms": binary_array(terms, bounds),
            "frequencies": binary_array(term_freqs.astype("<u4"), bounds),
        }
        batches.append(
            pa.record_batch(
                {"words": np.diff(words.offsets), "commonest": top_terms & 0xFFFFFFFF}
                | packed_columns
            )
        )
    return pa.concat_batches(batches)


def unpack_arrays(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a terms or frequencies column into a flat array and per-document offsets."""
    data, offsets = binary_buffers(values)
    return data.view("<u4"), offsets // 4


class CorpusStatistics(NamedTuple):
    """The document count (`texts`), word count (`words`) and document frequency per hash bucket (`texts_with`)."""

    texts: int
    words: int
    texts_with: np.ndarray

    def holders(self, terms: np.ndarray) -> np.ndarray:
        return np.minimum(
            self.texts_with[terms % NUM_HASH_BUCKETS], self.texts, dtype=np.int64
        )

    def idf(self, terms: np.ndarray) -> np.ndarray:
        return np.log((self.texts + 1) / (self.holders(terms) + 0.5))

    def saturation(self, term_freqs: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            term_freqs
            * (K1 + 1)
            / (
                term_freqs
                + K1 * (1 - B + B * words * (self.texts / max(self.words, 1)))
            )
        )


def count_document_frequencies(term_stats: DataFrame) -> np.ndarray:
    """Sum the terms' document frequencies per hash bucket, over all documents, into a fixed-size array.

    Most counts are small or zero, so they are transferred compressed and decompressed one row at a time.
    """

    def compress_counts(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        compressed = pa.array(
            [zlib.compress(counts[row], 1) for row in nonzero_rows], pa.binary()
        )
        return pa.record_batch(
            {
                "row": nonzero_rows,
                "most": counts.max(axis=1)[nonzero_rows],
                "counts": compressed,
            }
        )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASH_BUCKETS, np.int64)
        for batch in batches:
            np.add.at(counts, unpack_arrays(batch["terms"])[0] % NUM_HASH_BUCKETS, 1)
        yield compress_counts(counts.reshape(-1, _BUCKETS_PER_ROW))

    def merge_counts(
        batches: Iterator[pa.RecordBatch], dtype: np.dtype = np.int64
    ) -> np.ndarray:
        counts = np.zeros(
            (NUM_HASH_BUCKETS // _BUCKETS_PER_ROW, _BUCKETS_PER_ROW), dtype
        )
        for batch in batches:
            for row, compressed in zip(
                batch["row"].to_pylist(), batch["counts"], strict=True
            ):
                counts[row] += np.frombuffer(
                    zlib.decompress(compressed.as_buffer()), np.int64
                )
        return counts

    schema = "row long, most long, counts binary"
    partial_counts = (
        term_stats.select("terms").mapInArrow(count_terms, schema).repartition("row")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: [compress_counts(merge_counts(batches))], schema
    ).toArrow()
    return merge_counts(
        totals.to_batches(),
        np.min_scalar_type(-max(totals["most"].to_pylist(), default=0) - 1),
    ).ravel()


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys. Sorting keys packed with their indices is much faster than `argsort`."""
    return (
        np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        ).view(np.int64)
        & 0xFFFFFFFF
    )


def _sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of unsigned 32-bit values lexicographically by packing each pair into 64 bits."""
    pairs = np.empty((len(first), 2), "<u4")
    pairs[:, 1], pairs[:, 0] = first, second
    pairs.view("<u8").ravel().sort()
    return pairs[:, 1].copy(), pairs[:, 0].copy()


def _match_terms(terms: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `terms` in the sorted array `among`, and return the indices of the matches in both arrays."""
    positions = np.searchsorted(among, terms)
    match_idx = (
        np.flatnonzero(among.take(positions, mode="clip") == terms)
        if len(among)
        else positions[:0]
    )
    return match_idx, positions[match_idx]


class InvertedIndex:
    """Posting lists with BM25 weights, built from `rows` of term statistics."""

    def __init__(self, rows: pa.RecordBatch, corpus_stats: CorpusStatistics):
        (terms, bounds), (term_freqs, _) = unpack_arrays(rows["terms"]), unpack_arrays(
            rows["frequencies"]
        )
        term_order = _stable_argsort(terms)
        self.size = rows.num_rows
        self._bounds = run_bounds(terms[term_order])
        self._terms = terms[term_order[self._bounds[:-1]]]
        self._text = counts_to_run_ids(np.diff(bounds))[term_order]
        idf = np.repeat(corpus_stats.idf(self._terms), np.diff(self._bounds))
        self._weight = idf * corpus_stats.saturation(
            term_freqs[term_order], rows["words"].to_numpy()[self._text]
        )

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score every document against the distinct terms in `query`."""
        postings = concat_ranges(*self._lists(query))
        return np.bincount(
            self._text[postings], self._weight[postings], self.size
        ).astype(float, copy=False)

    def _lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each term's posting list."""
        positions = np.searchsorted(self._terms, terms)
        is_indexed = (
            self._terms.take(positions, mode="clip") == terms if len(self._terms) else 0
        )
        return (
            self._bounds[positions],
            self._bounds[positions + is_indexed] - self._bounds[positions],
        )


class QueryBlock:
    """A block of queries indexed by term. `text[starts[i] : starts[i] + askers[i]]` lists those with `terms[i]`."""

    def __init__(self, terms: pa.Array):
        flat_terms, query_bounds = unpack_arrays(terms)
        self.size = len(terms)
        flat_terms, self.text = _sort_pairs(
            flat_terms,
            np.repeat(np.arange(self.size, dtype=np.uint32), np.diff(query_bounds)),
        )
        term_bounds = run_bounds(flat_terms)
        self.terms = flat_terms[term_bounds[:-1]]
        self.starts = term_bounds[:-1]
        self.askers = np.diff(term_bounds)

    def asking(self, term_idx: np.ndarray) -> np.ndarray:
        """Return the indices of the queries containing each term in `term_idx`, concatenated term by term."""
        return self.text[concat_ranges(self.starts[term_idx], self.askers[term_idx])]

    def matrix(self, term_idx: np.ndarray) -> np.ndarray:
        """Build a 0/1 indicator matrix with one row per query and one column per term in `term_idx`."""
        indicators = np.zeros(len(term_idx) * self.size, np.float32)
        indicators[
            np.repeat(np.arange(len(term_idx)) * self.size, self.askers[term_idx])
            + self.asking(term_idx)
        ] = 1
        return indicators.reshape(len(term_idx), self.size).T


class _DenseTile(NamedTuple):
    """Dense `weights` for the frequent `terms` in a range of documents (`texts`), with one row per term."""

    texts: slice
    terms: np.ndarray
    weights: np.ndarray

    def write_to(self, scores: np.ndarray, queries: QueryBlock) -> None:
        """Write this tile's scores into `scores`.

        Terms that occur in few queries, such as those of another language, are multiplied only for those queries.
        """
        weight_rows, term_idx = _match_terms(self.terms, queries.terms)
        frequent_idx = np.flatnonzero(
            queries.askers[term_idx] > _FEW_QUERIES * queries.size
        )[:_DENSE_TERMS_AT_ONCE]
        np.matmul(
            queries.matrix(term_idx[frequent_idx]),
            self.weights[weight_rows[frequent_idx]],
            out=scores[:, self.texts],
        )
        weight_rows = np.delete(weight_rows, frequent_idx)
        term_idx = np.delete(term_idx, frequent_idx)
        for start, end in split_evenly(len(weight_rows), _DENSE_TERMS_AT_ONCE):
            query_idx = np.flatnonzero(np.bincount(queries.asking(term_idx[start:end])))
            scores[query_idx, self.texts] += (
                queries.matrix(term_idx[start:end])[query_idx]
                @ self.weights[weight_rows[start:end]]
            )


class _PostingStrips:
    """Postings sorted by term, in fixed-length strips for bulk copying. Each term's last strip is zero-padded."""

    def __init__(self, term: np.ndarray, text: np.ndarray, weight: np.ndarray):
        bounds = run_bounds(term)
        self._terms = term[bounds[:-1]]
        self._counts = -(-np.diff(bounds) // _POSTINGS_PER_STRIP)
        self._starts = counts_to_offsets(self._counts)
        shape = (self._starts[-1], _POSTINGS_PER_STRIP)
        self._text = np.zeros(shape, text.dtype)
        self._weight = np.zeros(shape, weight.dtype)
        positions = concat_ranges(
            self._starts[:-1] * _POSTINGS_PER_STRIP, np.diff(bounds)
        )
        self._text.ravel()[positions], self._weight.ravel()[positions] = text, weight

    def add_to(self, scores: np.ndarray, queries: QueryBlock) -> None:
        """Add posting weights to `scores` one query at a time, so that the row being updated stays in the CPU cache."""
        query_term_idx, strip_term_idx = _match_terms(queries.terms, self._terms)
        query_idx, term_idx = _sort_pairs(
            queries.asking(query_term_idx),
            np.repeat(strip_term_idx, queries.askers[query_term_idx]),
        )
        strip_counts = self._counts.take(term_idx)
        for chunk in slices_by_cost(
            strip_counts, _POSTINGS_AT_ONCE // _POSTINGS_PER_STRIP
        ):
            strips = concat_ranges(
                self._starts.take(term_idx[chunk]), strip_counts[chunk]
            )
            query_bounds = run_bounds(query_idx[chunk])
            doc_idx = self._text.take(strips, axis=0).astype(np.intp)
            weights = self._weight.take(strips, axis=0)
            strip_ranges = pairwise(
                counts_to_offsets(strip_counts[chunk])[query_bounds].tolist()
            )
            for row, (start, end) in zip(
                query_idx[chunk][query_bounds[:-1]].tolist(), strip_ranges, strict=True
            ):
                np.add.at(
                    scores[row], doc_idx[start:end].ravel(), weights[start:end].ravel()
                )


class BlockIndex(InvertedIndex):
    """An inverted index that scores a block of queries at once.

    The posting layout is built once and reused for all blocks: dense tiles hold terms that are frequent among nearby
    documents, and strips hold the rest. Weights are quantised to multiples of 1/256, so that their sums are exact in
    single precision regardless of summation order.
    """

    def __init__(self, rows: pa.RecordBatch, corpus_stats: CorpusStatistics):
        super().__init__(rows, corpus_stats)
        self._text = self._text.astype(np.min_scalar_type(self.size))
        self._weight = (np.rint(self._weight * 256) / 256).astype(np.float32)
        posting_terms = np.repeat(self._terms, np.diff(self._bounds))
        is_sparse = np.ones(len(self._text), dtype=bool)
        self._tiles = []
        for start, end in split_evenly(self.size, _TEXTS_PER_TILE):
            tile_postings = np.flatnonzero((self._text >= start) & (self._text < end))
            terms, doc_freqs = unique_counts(posting_terms[tile_postings])
            # Assume that a term is about as frequent in similar queries as it is in these documents.
            is_dense = (doc_freqs / (end - start)) ** 2 * _CELLS_PER_POSTING > 1
            dense_postings = tile_postings[np.repeat(is_dense, doc_freqs)]
            weights = np.zeros((is_dense.sum(), end - start), np.float32)
            weights[
                counts_to_run_ids(doc_freqs[is_dense]),
                self._text[dense_postings] - start,
            ] = self._weight[dense_postings]
            self._tiles.append(_DenseTile(slice(start, end), terms[is_dense], weights))
            is_sparse[dense_postings] = False
        self._strips = _PostingStrips(
            posting_terms[is_sparse], self._text[is_sparse], self._weight[is_sparse]
        )

    def block_scores(self, queries: QueryBlock) -> np.ndarray:
        """Return a score matrix with one row per query and one column per document."""
        scores = np.empty((queries.size, self.size), np.float32)
        for tile in self._tiles:
            tile.write_to(scores, queries)
        self._strips.add_to(scores, queries)
        return scores
