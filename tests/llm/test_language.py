"""Test held-out accuracy and n-gram back-off of language identification on synthetic languages."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex

from tests.llm.corpus import SYLLABLES, make_document, generate_text, table
from wakeline.llm.language import fit_languages, identify_languages


def predict_languages(spark, model, texts) -> list[tuple]:
    docs_df = table(
        spark,
        "documents",
        [make_document(n, text, None) for n, text in enumerate(texts)],
        clashing=True,
    )
    docs_df = docs_df.selectExpr("*", "7 AS language", "'own' AS language_score")
    return [
        (row.language, row.language_score)
        for row in sorted(identify_languages(docs_df, model).collect())
    ]


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(spark):
    rng = Random(3)
    rows = [
        make_document(n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "ka"] * 25)
    ]
    # A loan word has the n-grams of one language but occurs in another.
    rows += [
        make_document(None, "kakitu " * 60, "lo"),
        make_document(1, "ka " * 999, None),
        make_document(2, None, "xx"),
        rows[0],
    ]
    model = fit_languages(table(spark, "documents", rows))
    assert model.languages[0] in SYLLABLES and sorted(model.languages) == sorted(
        SYLLABLES
    )

    held_out = [*SYLLABLES] * 30
    predictions = predict_languages(
        spark, model, [generate_text(rng, 6, lang) for lang in held_out]
    )
    assert [language for language, _ in predictions] == held_out and all(
        0.65 < score <= 1 for _, score in predictions
    )

    long_text = generate_text(rng, 50, "lo") + " " + generate_text(rng, 400_000, "ka")
    texts = [
        "kakitu",
        "tukikatukikatuki",
        "ШАШАШАШАШАША",
        long_text,
        None,
        "",
        "12 %! \u0301",
        "中文",
    ]
    predictions = predict_languages(spark, model, texts)
    assert [language for language, _ in predictions] == [
        "lo",
        "ka",
        "zh",
        "ka",
        "und",
        "und",
        "und",
        model.languages[0],
    ]
    assert [score for _, score in predictions[4:]] == [0, 0, 0, 1 / 3]


def test_model_respects_max_entries(spark):
    rng = Random(4)
    docs_df = table(
        spark,
        "documents",
        [
            make_document(n, generate_text(rng, 200, lang), lang)
            for n, lang in enumerate([*SYLLABLES] * 9)
        ],
    )
    model = fit_languages(docs_df, max_entries=900)
    assert sum(len(entries["gain"]) for entries in model.tables.values()) <= 900
    assert [
        language
        for language, _ in predict_languages(
            spark, model, [generate_text(rng, 9, lang) for lang in SYLLABLES]
        )
    ] == [*SYLLABLES]


def test_max_entries_does_not_change_predictions(spark):
    rng = Random(5)
    rows = [
        make_document(n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 9)
    ]
    # Add a rare loan word that n-gram back-off would assign to another language.
    docs_df = table(
        spark, "documents", [*rows, make_document(99, "kakitunarikuta", "lo")]
    )
    texts = [
        "kakitunarikuta",
        None,
        "12 %",
        "中文",
        *(generate_text(rng, 3, lang) for lang in [*SYLLABLES] * 9),
        None,
    ]
    capped, full = (
        predict_languages(spark, fit_languages(docs_df, max_entries=limit), texts)
        for limit in (900, 2_000_000)
    )
    assert capped[0][0] == "lo"
    assert capped == [
        (language, pytest.approx(score, rel=1e-5)) for language, score in full
    ]


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(
        spark, fit_languages(table(spark, "documents", [])), ["ka", None]
    ) == [("und", 0), ("und", 0)]


def build_reference_identifier(rows: list[dict], languages: list[str]):
    """Build a dict-based reference language identifier. N-gram order 0 holds whole words."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())

    def extract_features(word: str, order: int) -> list[str]:
        padded = f" {word} " if order > 1 else word
        return (
            [padded[i : i + order] for i in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    counts = [{language: Counter() for language in languages} for _ in range(6)]
    for row in rows:
        for order, order_counts in enumerate(counts):
            order_counts[row["lang"]].update(
                key
                for word in tokenize(row["text"])
                for key in extract_features(word, order)
            )
    totals = [
        {language: counter.total() for language, counter in order_counts.items()}
        for order_counts in counts
    ]
    floors = [
        min(
            min(counter.values()) / counter.total() for counter in order_counts.values()
        )
        / 2
        for order_counts in counts
    ]

    def score_word(word: str) -> np.ndarray:
        for order in (0, 5, 4, 3, 2, 1):
            keys = extract_features(word, order)
            feature_probs = [
                [counts[order][lang][key] / totals[order][lang] for lang in languages]
                for key in keys
            ]
            if known_probs := [probs for probs in feature_probs if any(probs)]:
                return np.log(
                    np.maximum(np.array(known_probs) / floors[order], 1)
                ).mean(axis=0)
        return np.zeros(len(languages))

    def identify(text: str | None) -> tuple:
        word_counts = Counter(tokenize(text))
        if not word_counts:
            return "und", 0
        log_scores = sum(n * score_word(word) for word, n in word_counts.items())
        confidence = (
            1
            / np.exp(
                (log_scores - log_scores.max()) / math.sqrt(word_counts.total())
            ).sum()
        )
        return languages[log_scores.argmax()], pytest.approx(confidence, rel=1e-4)

    return identify


@pytest.mark.parametrize("max_entries", [0, 900, 2_000_000])
def test_predictions_match_reference(spark, max_entries):
    rng = Random(6)
    rows = [
        make_document(n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 9)
    ]
    rows += rows[:4]
    texts = [
        None,
        "",
        "12 %",
        "中文",
        *(
            generate_text(rng, count, lang)
            for lang in SYLLABLES
            for count in (1, 2, 3, 9)
        ),
    ]
    texts += [
        f"{generate_text(rng, 2)} {generate_text(rng, 2, 'lo')} kalo kalo xka"
        for _ in range(9)
    ] * 2 + [generate_text(rng, 90) * 2_000]
    model = fit_languages(table(spark, "documents", rows), max_entries=max_entries)
    assert predict_languages(spark, model, texts) == list(
        map(build_reference_identifier(rows, model.languages), texts)
    )
