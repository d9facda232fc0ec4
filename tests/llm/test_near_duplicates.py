"""Test near-duplicate clustering against brute-force pairwise alignment."""

import re
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    reference_components,
    make_document,
    generate_text,
    strings,
    table,
    words,
)
from wakeline.llm import order_minhash
from wakeline.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)

SEQUENCES = st.lists(st.integers(0, 5), min_size=1, max_size=40)


def lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for item in a:
        prev_row, row = row, [0]
        for j, other in enumerate(b):
            row.append(
                prev_row[j] + 1 if item == other else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def is_similar(a: list, b: list) -> bool:
    if 9 * min(sum(item in set(b) for item in a), len(b)) < 4 * (len(a) + len(b)):
        return False
    return bool(a and b) and 9 * lcs_length(a, b) >= 4 * (len(a) + len(b))


def make_shingles(text: str) -> list[tuple]:
    tokens = re.findall(r"\w+", text.lower())
    return [
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    ]


@given(SEQUENCES, SEQUENCES, st.integers(0, 40))
@settings(deadline=None, database=None, max_examples=300)
def test_banded_lcs_is_exact_when_min_length_is_reached(a, b, min_length):
    min_length = min(min_length, len(a), len(b))
    expected = lcs_length(a, b)
    original_strip_rows, order_minhash._STRIP_ROWS = order_minhash._STRIP_ROWS, 4
    try:
        actual = order_minhash.banded_lcs_length(a, b, min_length)
    finally:
        order_minhash._STRIP_ROWS = original_strip_rows
    assert actual == expected if expected >= min_length else actual < min_length


def test_sketches_are_sensitive_to_shingle_order_and_frequency():
    rng = Random(5)
    first = generate_text(rng, 200)
    second = generate_text(rng, 200)
    multipliers = np.random.default_rng(0).integers(
        1 << 32, size=400, dtype=np.uint32
    ) | np.uint32(1)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} {second} " * 2]
    original, swapped, doubled = (
        shingles[
            order_minhash.ordered_minima(
                order_minhash.label_occurrences(shingles), multipliers, 4
            )
        ]
        for shingles in order_minhash.shingle_sequences(strings(texts), 5)
    )
    assert (np.sort(original) == np.sort(swapped)).all(axis=1).mean() > 0.8
    assert (original == swapped).all(axis=1).mean() < 0.25 and (
        original == doubled
    ).all(axis=1).mean() < 0.25


def test_clusters_match_brute_force_with_skewed_buckets(spark):
    rng, texts = Random(6), []

    def apply_random_edits(tokens: list[str], num_edits: int) -> list[str]:
        tokens = list(tokens)
        for position in rng.sample(range(len(tokens) - 3), num_edits):
            tokens[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 1), "lo"
            )
        return tokens

    template, passage, chain = words(rng, 90), words(rng, 60), words(rng, 100)
    texts += [apply_random_edits(template, rng.randint(0, 5)) for _ in range(60)]
    texts += [apply_random_edits(template[45:] + template[:45], 1) for _ in range(8)]
    texts += [passage + words(rng, rng.randint(2, 40)) for _ in range(25)]
    texts += [chain := apply_random_edits(chain, 1) for _ in range(25)]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(30)] + [
        passage[:size] for size in range(3, 12)
    ]
    texts = [" ".join(text) for text in texts]
    rng.shuffle(texts)

    sequences = [make_shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(sequences[a], sequences[b])
    ]
    docs = table(
        spark, "documents", [make_document(n, text) for n, text in enumerate(texts)]
    )
    rows = cluster_near_duplicates(docs, NearDuplicateConfig(block_texts=4)).collect()
    assert {row.doc_id: row.class_id for row in rows} == reference_components(
        range(len(texts)), edges
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_keeps_one_row_per_cluster_for_edge_case_documents(spark):
    rng = Random(7)
    long_text = generate_text(rng, 150_000)
    short_text = generate_text(rng, 30)
    other_text = generate_text(rng, 30)
    shared_prefix_text = long_text[: len(long_text) // 2] + generate_text(rng, 75_000)
    texts = {
        9: long_text,
        1: long_text.upper()[:-400],
        2: shared_prefix_text,
        3: None,
        4: "",
        5: "?!",
        6: "!?",
        7: short_text,
        None: short_text,
    }
    rows = [make_document(*item) for item in texts.items()] + [
        make_document(7, short_text),
        make_document(7, other_text),
    ]
    deduplicated_rows = drop_near_duplicates(
        table(spark, "documents", rows, clashing=True)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [1, 2, 3, 5, 6, 7, 7]
    assert all(
        row["kept"] == row["digest"] == row["row"] == "own" for row in deduplicated_rows
    )
