"""Test the pipeline queries against reference SQL on the sample data and expected results on a synthetic corpus."""

import base64
import hashlib
import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import pytest
from tokenizers import Tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import INSULTS, make_document, generate_text, table, write_corpus
from wakeline.llm import queries
from wakeline.llm.tables import default_tokenizer
from wakeline.sources.scratch import materialize
from wakeline.statements import get_query_sql

QUERIES = [
    query
    for query in vars(queries).values()
    if inspect.isfunction(query)
    and query.__module__ == queries.__name__
    and "data_dir" in inspect.signature(query).parameters
]


@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES if get_query_sql(query)],
    ids=lambda query: query.__name__,
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS SELECT * FROM '{sample_dir}/embeddings.parquet'"
        )
        assert_same_rows(
            query(spark, sample_dir),
            connection.sql(get_query_sql(query)).to_arrow_table(),
        )


def test_queries_respect_held_out_folds_and_compute_derived_columns(spark, tmp_path):
    def get_fold(doc_id: int, num_folds: int) -> int:
        return zlib.crc32(str(doc_id).encode()) % num_folds

    # To detect leakage, only held-out documents have language xx, and only held-out labels mark the second insult toxic.
    rng, doc_ids = Random(16), range(300)
    texts = [
        f"{generate_text(rng, 30)} {INSULTS[get_fold(n, 5) == 0] * (n % 3 == 0)}"
        for n in doc_ids
    ]
    docs = [
        make_document(n, texts[n], "xx" if get_fold(n, 4) == 2 else "ka")
        for n in doc_ids
    ]
    labels = [{"doc_id": n, "quality": 1, "toxic": int(n % 3 == 0)} for n in doc_ids]
    pages = [
        {
            "page_id": n,
            "url": f"http://a.net/{'es' if n else 'en'}/{n}",
            "html": "<p>é &lt;",
        }
        for n in range(2)
    ]
    data_dir = write_corpus(tmp_path, documents=docs, labels=labels, pages=pages)
    query_names = "toxicity_scores language_predictions duplicate_classes source_mixture packed_pieces url_verdicts"
    with ThreadPoolExecutor(4) as pool:
        toxicity, language, clusters, mixture, pieces, verdicts, extracted, records = (
            pool.map(
                lambda name: getattr(queries, name)(spark, data_dir).collect(),
                [*query_names.split(), "page_texts", "archive_round_trip"],
            )
        )

    expected = [
        (n, get_fold(n, 5) == 0, int(n % 3 == 0 and get_fold(n, 5) != 0))
        for n in doc_ids
    ]
    assert (
        sorted((row.doc_id, row.held_out, row.predicted) for row in toxicity)
        == expected
    )
    assert sorted(row[:3] for row in language) == [
        (n, get_fold(n, 4) == 2, "ka") for n in doc_ids
    ]
    assert sorted(clusters) == [(n, n, True) for n in doc_ids]
    assert 200 < len(mixture) < 400 and all(
        row.text == texts[row.doc_id] for row in mixture
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for row in pieces:
        token_ids = [*tokenizer.encode(texts[row.doc_id]).ids, 2][
            row.start : row.start + row.length
        ]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in token_ids)
        )
    assert [row[3:5] for row in sorted(verdicts)] == [
        (None, "allow"),
        ("net/es/", "block"),
    ]
    assert [row[2:] for row in extracted] == [("é <", 3)] * 2
    digest = base64.b32encode(hashlib.sha1("<p>é &lt;".encode()).digest()).decode()
    assert sorted(records) == [
        (0, 10, digest, "revisit", 1),
        (1, 10, digest, "response", None),
    ]
