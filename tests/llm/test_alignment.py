"""Test token alignment against both tokenizer libraries and a reference implementation. All texts are synthetic."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_document, generate_text, strings, table, write_corpus
from wakeline.llm import queries
from wakeline.llm.alignment import (
    align_tokens,
    compute_alignment_metrics,
    count_links,
    get_token_groups,
)
from wakeline.llm.fragments import FRAGMENT_SCHEMA, compose, empty_fragment
from wakeline.llm.tables import default_tokenizer
from wakeline.llm.vocabularies import PairEncoder, Vocabulary

TOKENIZER_FILES = default_tokenizer("byte_bpe_50k.json"), default_tokenizer(
    "piece_bpe_32k.model"
)
EDGE_CASE_CHARS = " \n\t\r.,'sStaeé1»語🙂▁\u00a0\u0085\u2003\u2028\u3000\x1c\x00"
RNG = Random(3)
TEXTS = [
    *(
        generate_text(RNG, count, lang)
        for count in (1, 30, 400)
        for lang in ("ka", "lo", "zh")
    ),
    *(
        None,
        "",
        " ",
        "a",
        "Twice the same.",
        "Twice the same.",
        "a ▁ that SentencePiece reads as a space",
    ),
    "It's <s> and <|endoftext|>,  too.\n\n\tTabs\r\n   and 語彙 🙂🙂 x\u00a0 y\u2003 z \x00 ",
    "=" * 300 + " " * 70 + "1234567890" * 9,
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, list[list[bytes]]]:
    byte_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    byte_tokenizer.encode_special_tokens = True
    token_bytes = [
        Vocabulary.load(path).spellings.to_pylist() for path in TOKENIZER_FILES
    ]
    return (
        byte_tokenizer,
        SentencePieceProcessor(model_file=TOKENIZER_FILES[1]),
        token_bytes,
    )


@cache
def encoder() -> PairEncoder:
    return PairEncoder(*map(Vocabulary.load, TOKENIZER_FILES))


def get_token_spans(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return a list of (token ID, start byte, end byte) tuples for each tokenizer."""
    byte_tokenizer, sp_tokenizer, token_bytes = libraries()
    token_spans = []
    for ids, vocab in zip(
        (byte_tokenizer.encode(f" {text}").ids, sp_tokenizer.encode(text or "")),
        token_bytes,
    ):
        if not text or b"".join(vocab[token] for token in ids) != f" {text}".encode():
            return [[], []]
        spans = pairwise(accumulate((len(vocab[token]) for token in ids), initial=0))
        token_spans.append([(token, *span) for token, span in zip(ids, spans)])
    return token_spans


def groups(text: str | None) -> list[tuple]:
    token_spans = get_token_spans(text)
    boundaries = sorted(
        set.intersection(*({end for _, _, end in spans} for spans in token_spans))
    )
    return [
        (
            start,
            stop,
            *(
                [token for token, _, end in spans if start < end <= stop]
                for spans in token_spans
            ),
        )
        for start, stop in pairwise([0, *boundaries])
    ]


def links(text: str | None) -> list[tuple[int, int]]:
    return [
        (a[0], b[0])
        for a, b in product(*get_token_spans(text))
        if a[1] < b[2] and b[1] < a[2]
    ]


def summarize_rows(rows: list[dict]) -> Counter:
    links_by_doc = [links(row["text"]) for row in rows]
    counts = Counter(link for doc_links in links_by_doc for link in doc_links)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    metrics = Counter()
    for row, doc_links in zip(rows, links_by_doc):
        serialized = [
            f"{','.join(map(str, a))}|{','.join(map(str, b))}"
            for _, _, a, b in groups(row["text"])
        ]
        digest = (
            hashlib.sha256(";".join(serialized).encode()).hexdigest()
            if serialized
            else ""
        )
        link_stats = sum(
            counts[link] == max_counts[link[1]] for link in doc_links
        ), sum(counts[link] for link in doc_links)
        metrics[
            row["doc_id"],
            *map(len, get_token_spans(row["text"])),
            len(serialized),
            len(doc_links),
            *link_stats,
            digest,
        ] += 1
    return metrics


def test_token_bytes_match_library_decoding():
    byte_tokenizer, sp_tokenizer, token_bytes = libraries()
    assert all(
        byte_tokenizer.decode([n]) == token_bytes[0][n].decode(errors="replace")
        for n in range(0, 50_256, 7)
    )
    piece_bytes = [
        token_bytes[1][sp_tokenizer.piece_to_id(piece)]
        for piece in ("▁the", "<0x0A>", "é")
    ]
    assert piece_bytes == [b" the", b"\n", "é".encode()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=25), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [
        [[token for token, _, _ in get_token_spans(text)[side]] for text in texts]
        for side in (0, 1)
    ]
    assert [ids.to_pylist() for ids in encoder().encode(strings(texts))] == expected


def test_fragment_composition_is_associative_and_has_identity(spark):
    def make_fragments(tag: bytes) -> list[tuple]:
        prefix, middle, suffix = (
            (offset, tag + part, part + tag)
            for offset, part in ((0, b"p"), (3, b"m"), (7, b"s"))
        )
        return [(prefix, [], None), (prefix, [], suffix), (prefix, [middle], suffix)]

    triples_df = spark.createDataFrame(
        list(product(*map(make_fragments, (b"1", b"2", b"3")))),
        f"x {FRAGMENT_SCHEMA}, y {FRAGMENT_SCHEMA}, z {FRAGMENT_SCHEMA}",
    )
    x, y, z = map(F.col, "xyz")
    composed_df = triples_df.withColumns(
        {"xy": compose(x, y), "yz": compose(y, z), "none": empty_fragment()}
    )
    laws_hold = (compose(F.col("xy"), z) == compose(x, F.col("yz"))) & (
        compose(x, F.col("none")) == x
    )
    assert (
        composed_df.filter(laws_hold & (compose(F.col("none"), x) == x)).count() == 27
    )


def test_alignment_matches_reference_with_small_chunks_and_deep_merge_tree(spark):
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(TEXTS)]
    rows += [rows[4], make_document(None, TEXTS[3]), make_document(None, TEXTS[5])]
    alignment = align_tokens(
        table(spark, "documents", rows, clashing=True),
        *TOKENIZER_FILES,
        chunk_bytes=5,
        fan_in=6,
    )

    expected = Counter(
        str((row["doc_id"], *group)) for row in rows for group in groups(row["text"])
    )
    assert (
        Counter(str(tuple(group)) for group in get_token_groups(alignment).collect())
        == expected
    )
    counts = Counter(link for row in rows for link in links(row["text"]))
    assert {
        (row.a_id, row.b_id): row.links for row in count_links(alignment).collect()
    } == counts
    assert Counter(
        map(
            tuple,
            compute_alignment_metrics(alignment, max_broadcast_pairs=40).collect(),
        )
    ) == summarize_rows(rows)


def test_query_returns_metrics_for_every_document(spark, tmp_path):
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(TEXTS)]
    result_df = queries.token_alignment(spark, write_corpus(tmp_path, documents=rows))
    assert result_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert Counter(map(tuple, result_df.collect())) == summarize_rows(rows)


def test_long_text_is_split_into_runs_without_losing_tokens(spark):
    text = generate_text(Random(1), 60_000, "lo")
    runs = (
        align_tokens(
            table(spark, "documents", [make_document(1, text)]), *TOKENIZER_FILES
        )
        .runs.orderBy("start")
        .toArrow()
    )
    assert runs.num_rows > 20
    for path, side, expected in zip(TOKENIZER_FILES, "ab", get_token_spans(text)):
        ids, _ = Vocabulary.load(path).unpack(runs[side].combine_chunks())
        assert ids.tolist() == [token for token, _, _ in expected]


def test_rejects_fan_in_below_two(spark):
    with pytest.raises(ValueError):
        align_tokens(table(spark, "documents", []), *TOKENIZER_FILES, fan_in=1)
