"""Tests for the toxicity model's held-out accuracy. The insults and group names are fictional."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import INSULTS, make_document, generate_text, strings, table
from wakeline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wakeline.llm.words import hash_strings


def make_labels_df(spark, labels: dict):
    return table(
        spark,
        "labels",
        [
            {"doc_id": doc_id, "quality": None, "toxic": label}
            for doc_id, label in labels.items()
        ],
    )


def scores(docs, model) -> dict:
    return {row.doc_id: row.toxicity for row in score_toxicity(docs, model).collect()}


def test_learns_pairwise_interactions_that_are_not_linearly_separable(spark):
    # Each word is equally frequent in both classes: an insult is toxic only when paired with one of the two groups.
    rng, rows, labels = Random(1), [], {}
    for doc_id in range(800):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            make_document(
                doc_id,
                f"{generate_text(rng, 8)} {INSULTS[insult]} {generate_text(rng, 8)} {('elves', 'dwarves')[group]}",
            )
        )
        labels[doc_id] = int(insult == group)
    docs = table(spark, "documents", rows)
    doc_scores = scores(
        docs,
        fit_toxicity(
            docs,
            make_labels_df(spark, {doc_id: labels[doc_id] for doc_id in range(600)}),
        ),
    )
    assert (
        sum((doc_scores[doc_id] >= 0.5) == labels[doc_id] for doc_id in range(600, 800))
        >= 195
    )


def test_detects_insults_at_any_position_and_scores_edge_case_documents(spark):
    rng = Random(2)
    labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(500)}
    rows = [
        make_document(
            n, " ".join([generate_text(rng, 60), *rng.sample(INSULTS, 2 * labels[n])])
        )
        for n in labels
    ]
    long_text = generate_text(rng, 300_000)
    unseen_texts = {
        1000: long_text,
        1001: f"{long_text} Blorf, GNARG!",
        1002: "",
        1003: None,
        1004: "snivvelling wugsnouts",
        None: "ka",
    }
    docs = table(
        spark,
        "documents",
        rows + rows[:9] + [make_document(*item) for item in unseen_texts.items()],
        clashing=True,
    )
    model = fit_toxicity(
        docs,
        make_labels_df(spark, labels | {1002: None, None: 1, 9999: 1}),
        max_examples=400,
    )
    doc_scores = scores(docs, model)
    assert {doc_id for doc_id, score in doc_scores.items() if score >= 0.5} == {
        *range(0, 500, 5),
        1001,
        1004,
    }
    assert doc_scores[1002] == doc_scores[1003] and all(
        0 <= score <= 1 for score in doc_scores.values()
    )


@pytest.mark.parametrize("toxic, score", [({}, 0.25), ({1: 0}, 0.25), ({1: 1}, 0.75)])
def test_scores_are_constant_when_a_label_class_is_missing(spark, toxic, score):
    docs = table(spark, "documents", [make_document(1, "ka"), make_document(2, None)])
    assert scores(
        docs, fit_toxicity(docs, make_labels_df(spark, toxic))
    ) == pytest.approx({1: score, 2: score})


def test_scores_are_calibrated_to_base_rate_before_sampling(spark):
    # All texts are identical, so the optimal score is the fraction of toxic labels.
    docs = table(spark, "documents", [make_document(n, "ka ki") for n in range(1000)])
    model = fit_toxicity(
        docs,
        make_labels_df(spark, {n: int(n % 10 == 0) for n in range(1000)}),
        max_examples=100,
    )
    assert scores(docs, model)[1] == pytest.approx(0.1, abs=0.02)


@pytest.mark.parametrize("prose_words, any_with_any", [(300, False), (0, True)])
def test_feature_selection_keeps_interaction_only_terms(
    spark, prose_words, any_with_any
):
    # Each of the 48 terms is equally frequent in both classes, and rarer than hundreds of filler words.
    rng, rows, labels = Random(7), [], {}
    for doc_id in range(3500):
        insult_variant = rng.randrange(12)
        insult = rng.randrange(2)
        group = rng.randrange(2)
        group_variant = rng.randrange(12) if any_with_any else insult_variant
        rows.append(
            make_document(
                doc_id,
                f"i{insult_variant}x{insult} {generate_text(rng, prose_words)} g{group_variant}x{group}",
            )
        )
        labels[doc_id] = int(insult == group)
    docs = table(spark, "documents", rows)
    doc_scores = scores(
        docs,
        fit_toxicity(
            docs,
            make_labels_df(spark, {doc_id: labels[doc_id] for doc_id in range(3000)}),
        ),
    )
    assert (
        sum(
            (doc_scores[doc_id] >= 0.5) == labels[doc_id]
            for doc_id in range(3000, 3500)
        )
        >= 475
    )


def test_scores_match_reference_factorization_machine(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{number}" for number in range(12)]
    terms = (hash_strings(strings(vocabulary)) >> 32).astype(np.int64)
    model = ToxicityModel(
        terms, -0.3, rng.normal(size=12), rng.normal(size=(12, 3)) / 2
    )
    texts = [rng.integers(15, size=size).tolist() for size in range(20)]
    rows = [
        make_document(n, ", ".join(f"W{word}" for word in text))
        for n, text in enumerate(texts)
    ]

    def reference_score(word_ids: list[int]) -> float:
        known_words = {word for word in word_ids if word < 12}
        interactions = sum(
            model.factors[a] @ model.factors[b] for a, b in combinations(known_words, 2)
        )
        return 1 / (
            1
            + math.exp(
                -model.bias
                - sum(model.weights[word] for word in known_words)
                - interactions
            )
        )

    docs = table(spark, "documents", rows).selectExpr("*", "'own' AS toxicity")
    assert scores(docs, model) == pytest.approx(
        dict(enumerate(map(reference_score, texts)))
    )
