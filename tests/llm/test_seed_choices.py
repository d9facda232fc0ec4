"""Test that top-k seed selection is exact for each text and does not copy a block's score matrix."""

import tracemalloc
from collections.abc import Callable
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import strings
from tests.llm.test_block_scores import build_block_index
from wakeline.llm import bm25, claims


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_seed_batch(seed_keys: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"draw": seed_keys, "room": seed_keys + 1})


@pytest.mark.parametrize("few_queries", [0, 0.1, 1])
def test_terms_common_in_one_tile_and_rare_in_another_are_counted_once(
    monkeypatch, few_queries
):
    monkeypatch.setattr(bm25, "_TEXTS_PER_TILE", 70)
    monkeypatch.setattr(bm25, "_FEW_QUERIES", few_queries)
    rng = Random(6)
    prefix_pools = ["a" * 200 + "b"] * 150 + ["b" * 200 + "a"] * 151
    texts = [
        " ".join(
            f"{rng.choice(prefixes)}{int(rng.paretovariate(0.5))}" for _ in range(30)
        )
        for prefixes in prefix_pools
    ]
    index = build_block_index([*texts, ""])
    terms = bm25.compute_term_stats(strings(["", *texts[:155]]))["terms"]
    entries, offsets = bm25.unpack_arrays(terms)
    expected = [index.scores(query) for query in np.split(entries, offsets[1:-1])]
    assert np.array_equal(index.block_scores(bm25.QueryBlock(terms)), expected)


@pytest.mark.parametrize("count", [2, 7, 34, 128, 301])
def test_selects_highest_lift_candidates_and_breaks_ties_by_lowest_seed_key(count):
    rng = np.random.default_rng(count)
    seed_keys = np.arange(count)
    scores = (
        rng.integers(1, 9, (count, 60))
        * (rng.random((count, 60)) < np.linspace(0, 1, 60))
    ).astype(np.float32)
    baseline_scores = rng.integers(1, 4, count).astype(np.float32)
    top_candidates = np.zeros((60, claims.MAX_CANDIDATES), claims._CANDIDATE_DTYPE)
    for block in seed_keys[1::2], seed_keys[::2]:
        claims._update_top_candidates(
            top_candidates,
            scores[block],
            baseline_scores[block],
            make_seed_batch(seed_keys[block]),
        )
    for candidates, doc_scores in zip(top_candidates, scores.T, strict=True):
        expected_seeds = sorted(
            seed_keys[doc_scores > 0],
            key=lambda seed: -doc_scores[seed] / baseline_scores[seed],
        )[: claims.MAX_CANDIDATES]
        assert candidates[candidates["lift"] > 0].tolist() == [
            (doc_scores[n] / baseline_scores[n], n, n + 1, doc_scores[n])
            for n in expected_seeds
        ]


def test_scoring_and_candidate_selection_do_not_copy_score_matrix():
    texts = [f"all of these w{n % 100}" for n in range(2000)]
    index = build_block_index(texts)
    queries = bm25.QueryBlock(bm25.compute_term_stats(strings(texts[:1000]))["terms"])
    scores = index.block_scores(queries)
    top_candidates = np.zeros((2000, claims.MAX_CANDIDATES), claims._CANDIDATE_DTYPE)
    baseline_scores = np.ones(1000, np.float32)
    seeds = make_seed_batch(np.arange(1000))
    assert measure_peak_bytes(lambda: index.block_scores(queries)) < 1.5 * scores.nbytes
    assert (
        measure_peak_bytes(
            lambda: claims._update_top_candidates(
                top_candidates, scores, baseline_scores, seeds
            )
        )
        < scores.nbytes
    )
