"""Test that BM25 scoring of a query block is exact and only uses per-query memory for terms in the index."""

import tracemalloc
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import strings
from wakeline.llm import bm25


def build_block_index(texts: list[str]) -> bm25.BlockIndex:
    term_stats = bm25.compute_term_stats(strings(texts))
    doc_freqs = np.bincount(
        bm25.unpack_arrays(term_stats["terms"])[0] % bm25.NUM_HASH_BUCKETS,
        minlength=bm25.NUM_HASH_BUCKETS,
    )
    return bm25.BlockIndex(
        term_stats,
        bm25.CorpusStatistics(
            len(texts), sum(term_stats["words"].to_pylist()), doc_freqs
        ),
    )


@pytest.mark.parametrize("cells_per_posting", [0, 300, 10**9])
def test_block_scores_match_single_query_scores(monkeypatch, cells_per_posting):
    monkeypatch.setattr(bm25, "_CELLS_PER_POSTING", cells_per_posting)
    monkeypatch.setattr(bm25, "_DENSE_TERMS_AT_ONCE", 3)
    monkeypatch.setattr(bm25, "_POSTINGS_AT_ONCE", 20)
    rng = Random(4)
    texts = [
        " ".join(f"{stem}{int(rng.paretovariate(0.5))}" for _ in range(n))
        for stem in "ab"
        for n in range(60)
    ]
    terms = bm25.compute_term_stats(strings([*texts[::2], "unknown"]))["terms"]
    flat_terms, offsets = bm25.unpack_arrays(terms)
    for index in build_block_index(texts), build_block_index([""]):
        expected = [
            index.scores(query) for query in np.split(flat_terms, offsets[1:-1])
        ]
        assert np.array_equal(index.block_scores(bm25.QueryBlock(terms)), expected)
        assert not index.block_scores(bm25.QueryBlock(terms[:1])).any()


def test_unindexed_terms_use_no_per_query_memory():
    index = build_block_index(["w0 other", "other"])
    query = " ".join(f"w{n}" for n in range(1000))
    queries = bm25.QueryBlock(bm25.compute_term_stats(strings([query] * 500))["terms"])
    tracemalloc.start()
    try:
        scores, (_, peak_bytes) = (
            index.block_scores(queries),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert scores[:, 0].all() and not scores[:, 1].any()
    assert peak_bytes < 500_000
