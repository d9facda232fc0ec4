"""Test sequence packing against the reference tokenizer and retrieval against a reference BM25 implementation."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_document, generate_text, strings, table, words
from wakeline.llm import bm25, claims, tokens
from wakeline.llm.filling import SequencePacker
from wakeline.llm.packing import assemble_sequences, pack_documents
from wakeline.llm.tables import default_tokenizer

TEXT_FRAGMENTS = [
    *"aZéÉßÿİΣ中1.,!' \n\t\x1c\x85\xa0\u0301\u030c😀",
    "'s",
    "the",
    "Hello",
    "<|endoftext|>",
    "</w>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[tokens.BatchTokenizer, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return tokens.BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    batched, reference = tokenizers
    assert batched.encode(strings(texts)).to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 30)
    (batched, reference), rng = tokenizers, Random(9)
    for text in (generate_text(rng, 50, "lo") for _ in range(5)):
        assert batched.encode(strings([text])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]


def test_packs_every_token_exactly_once_and_fills_sequences(spark):
    rng, window = Random(10), 256
    texts = {n: generate_text(rng, rng.randint(1, 150), "lo") for n in range(200)} | {
        200: None,
        201: "",
        None: "ka",
    }
    texts[202] = generate_text(rng, 20_000)
    copy_counts = Counter(dict.fromkeys(texts, 1)) + Counter({5: 400})
    docs = table(
        spark,
        "documents",
        [make_document(doc_id, texts[doc_id]) for doc_id in copy_counts.elements()],
        clashing=True,
    )
    pieces, repartitioned_pieces = (
        pack_documents(df, default_tokenizer(), window=window, shard_bytes=20_000)
        for df in (docs, docs.repartition(5))
    )
    rows = sorted(pieces.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert rows == sorted(
        repartitioned_pieces.collect(), key=lambda row: (row.sequence_id, row.offset)
    )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    coverage = {
        doc_id: np.zeros((copy_counts[doc_id], len(doc_tokens)), int)
        for doc_id, doc_tokens in token_ids.items()
    }
    sequences = defaultdict(bytes)
    for row in rows:
        assert (
            row.doc_tokens == len(token_ids[row.doc_id])
            and row.offset == len(sequences[row.sequence_id]) // 4
        )
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == token_ids[row.doc_id][row.start : row.start + row.length]
        )
        coverage[row.doc_id][row.copy - 1, row.start : row.start + row.length] += 1
        sequences[row.sequence_id] += bytes(row.ids)
    assert all((counts == 1).all() for counts in coverage.values())
    sizes = [len(sequence) // 4 for sequence in sequences.values()]
    assert max(sizes) == window and sum(sizes) > 0.97 * window * len(sizes)

    for sequence_id, size, padded in assemble_sequences(pieces, window).collect():
        assert padded == sequences[sequence_id].ljust(
            4 * (size if size.bit_count() == 1 else window), b"\0"
        )


def generate_topic_texts(count: int) -> list[str]:
    rng = Random(11)
    topics = [words(rng, 120, "lo") for _ in range(6)]
    return [
        " ".join(rng.choices(topics[n % 6], k=rng.randint(8, 150)) + words(rng, 5))
        for n in range(count)
    ]


def reference_bm25_weights(texts: list[str]) -> tuple[list[dict[str, float]], Counter]:
    """Return the BM25 term weights for each text and the document frequency of each term."""
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def compute_weight(word: str, tf: Counter) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        return (
            idf
            * tf[word]
            * 2.2
            / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    return [
        {word: compute_weight(word, tf) for word in tf} for tf in term_freqs
    ], doc_freqs


def test_neighbour_assignment_matches_reference_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(claims, "_SEEDS_PER_BLOCK", 25)
    monkeypatch.setattr(claims, "_TEXTS_PER_INDEX", 30)
    texts = generate_topic_texts(300) * 2
    capacity = 1500
    (weights, doc_freqs), seeds = reference_bm25_weights(texts), range(0, 600, 5)
    extra_columns = {
        "draw": range(600),
        "bytes": [len(text) for text in texts],
        "room": [capacity] * 600,
    }
    df = spark.createDataFrame(
        pa.table(bm25.compute_term_stats(strings(texts)).to_pydict() | extra_columns)
    ).repartition(3)
    corpus_stats = bm25.CorpusStatistics(
        600,
        sum(len(text.split()) for text in texts),
        bm25.count_document_frequencies(df),
    )
    seed_and_neighbour_dfs = df.filter("draw % 5 = 0"), df.filter("draw % 5 != 0")
    assignments_df = claims.assign_neighbours_to_seeds(
        *seed_and_neighbour_dfs, spark.sparkContext.broadcast(corpus_stats), 50_000, 100
    )

    def score_pair(seed: int, neighbour: int) -> float:
        return (
            sum(
                round(256 * weight)
                for word, weight in weights[neighbour].items()
                if word in weights[seed]
            )
            / 256
        )

    baseline_weights = {
        word: n / 600 * math.log(601 / (n + 0.5)) for word, n in doc_freqs.items()
    }
    baseline_scores = {
        seed: sum(map(baseline_weights.get, weights[seed])) + math.log(601)
        for seed in seeds
    }
    candidates = {
        n: sorted(seeds, key=lambda seed: -score_pair(seed, n) / baseline_scores[seed])
        for n in range(600)
        if n % 5
    }
    expected, assigned_bytes = {}, Counter()
    for rank in range(claims.MAX_CANDIDATES):
        pairs = [
            (ranked_seeds[rank], n)
            for n, ranked_seeds in candidates.items()
            if n not in expected
        ]
        for seed, n in sorted(pairs, key=lambda pair: -score_pair(*pair)):
            if assigned_bytes[seed] < capacity:
                expected[n], assigned_bytes[seed] = seed, assigned_bytes[seed] + len(
                    texts[n]
                )
    assert dict(assignments_df.collect()) == expected and len(expected) > len(seeds)


def test_packs_assigned_then_unassigned_neighbours_by_descending_relevance(spark):
    texts = generate_topic_texts(200)
    docs = table(
        spark, "documents", [make_document(n, text) for n, text in enumerate(texts)]
    )
    rows = (
        pack_documents(docs, default_tokenizer(), window=1500)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    (weights, _), on_topic = reference_bm25_weights(texts), []
    for _, (seed, *neighbours) in groupby(rows, lambda row: row.sequence_id):
        scores = [
            sum(weights[row.doc_id].get(word, 0) for word in weights[seed.doc_id])
            for row in neighbours
        ]
        assert [row.relevance for row in neighbours] == pytest.approx(
            scores
        ) and seed.relevance is None
        assert neighbours == sorted(
            neighbours, key=lambda row: (not row.claimed, -row.relevance)
        )
        on_topic += [
            row.doc_id % 6 == seed.doc_id % 6 for row in neighbours if row.claimed
        ]
    assert len(on_topic) > 100 and np.mean(on_topic) > 0.8


def test_packer_without_assignments_picks_highest_scoring_remaining_document():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 40, 80)
    scores = rng.random((80, 80))
    remaining = lengths.copy()
    pieces = SequencePacker(lengths, np.arange(80), scores.__getitem__, 100).fill(
        np.full(80, -1)
    )
    for row, _, length, _, offset, score in pieces:
        if offset == 0:
            seed = row
        else:
            assert score == scores[seed, row] == scores[seed, remaining > 0].max()
        remaining[row] -= length
    assert not remaining.any()


def test_finds_neighbours_across_shards(spark):
    # The texts come in pairs that share one of their 30 words. All texts have the same token count.
    rng = Random(14)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    vocabulary = sorted(
        token[:-4]
        for token in tokenizer.get_vocab()
        if re.fullmatch("[a-z]{4,}</w>", token)
    )
    single_token_words = [
        word
        for word in rng.sample(vocabulary, 8000)
        if len(tokenizer.encode(word)) == 1
    ]
    texts = [
        " ".join(
            [
                single_token_words[n // 2],
                *single_token_words[100 + 29 * n : 129 + 29 * n],
            ]
        )
        for n in range(200)
    ]
    docs = table(
        spark, "documents", [make_document(n, text) for n, text in enumerate(texts)]
    )
    rows = pack_documents(
        docs, default_tokenizer(), window=62, token_bytes=10, shard_bytes=4_000
    ).collect()

    assert sorted(row.doc_id for row in rows) == list(range(200)) and {
        row.length for row in rows
    } == {31}
    seeds = {row.sequence_id: row.doc_id for row in rows if row.offset == 0}
    matched_rows = [
        row for row in rows if row.offset and row.doc_id == seeds[row.sequence_id] ^ 1
    ]
    assert len(matched_rows) >= 40
    assert [row.relevance for row in matched_rows] == pytest.approx(
        [math.log(1 + 198.5 / 2.5)] * len(matched_rows)
    )
    assert all(row in matched_rows for row in rows if row.claimed)


def test_empty_corpus_produces_no_pieces(spark):
    assert (
        pack_documents(table(spark, "documents", []), default_tokenizer()).collect()
        == []
    )


def test_duplicate_texts_are_packed_into_different_sequences(spark):
    rng = Random(12)
    rows = [make_document(n, generate_text(rng, 20)) for n in range(100)]
    pieces = pack_documents(
        table(spark, "documents", rows * 2), default_tokenizer(), window=128
    ).collect()
    duplicate_keys = [
        key
        for key, count in Counter(
            (row.sequence_id, row.doc_id) for row in pieces
        ).items()
        if count > 1
    ]
    assert len(duplicate_keys) <= 2


def test_large_duplicate_group_is_packed_by_multiple_tasks(spark):
    rng = Random(13)
    rows = [make_document(n, generate_text(rng, 20)) for n in range(1200)] + [
        make_document(None, generate_text(rng, 20))
    ] * 600
    pieces = pack_documents(
        table(spark, "documents", rows),
        default_tokenizer(),
        window=256,
        shard_bytes=20_000,
    )
    duplicate_rows = (
        pieces.selectExpr("*", "spark_partition_id() AS task")
        .filter("doc_id IS NULL AND start = 0")
        .collect()
    )
    assert sorted(row.copy for row in duplicate_rows) == list(range(1, 601))
    assert (
        len({row.task for row in duplicate_rows}) > 1
        and len({row.sequence_id >> 32 for row in duplicate_rows}) >= 4
    )
