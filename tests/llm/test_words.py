"""Test the shared word-splitting, hashing and batching utilities against pure Python."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import strings
from wakeline.llm.arrays import slices_by_cost, align_batches_to_groups
from wakeline.llm.words import hash_strings, split_words

TEXTS = st.lists(
    st.text("abcXYZ019 .,'\n\téÉжЖ“—中\u0301\u00a0😀", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_and_hashes_consistently(texts):
    actual = split_words(strings(["skipped", *texts])[1:])
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    flat_words = actual.strings().to_pylist()
    assert [
        flat_words[start:end] for start, end in zip(actual.offsets, actual.offsets[1:])
    ] == expected
    assert np.array_equal(actual.hashes(), hash_strings(strings(flat_words)))
    assert len(set(actual.hashes())) == len(set(flat_words))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    long_words = [
        "a" * position + "b" + "a" * (99 - position) for position in range(100)
    ] + ["a" * size for size in range(1, 100)]
    assert len(set(hash_strings(strings(long_words)))) == len(long_words)


def test_slices_respect_cost_budget_and_cover_all_items():
    assert list(slices_by_cost(np.array([2, 3, 9, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 6))
@settings(deadline=None, database=None)
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    batch_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(batch_keys, []) == sorted(keys)
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(batch_keys, batch_keys[1:])
    )
