"""Tests for source proportions, row counts and shuffle order in source mixing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_document, get_physical_plan, table
from wakeline.llm.mixing import mix_sources

SIZES = {"hot": 6000, "plain": 2000, None: 1000, "rare": 2, "unlisted": 50}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SIZES.items() for _ in range(count)]
    return table(
        spark,
        "documents",
        [
            make_document(n, "ka ki ku", source=source)
            for n, source in enumerate(sources)
        ],
    )


def test_copy_counts_match_inverse_poisson_cdf_and_target_shares(docs):
    weights = {"hot": 2, "plain": 4, None: 1, "rare": 3, "absent": 99}
    mixed_df = mix_sources(docs, weights, seed=4)
    rows = mixed_df.collect()
    shares = {
        source: count / len(rows)
        for source, count in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx(
        {"hot": 0.2, "plain": 0.4, None: 0.1, "rare": 0.3}, abs=0.02
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)

    copy_counts = Counter(row.doc_id for row in rows)
    for doc_id, source, row_hash in docs.select(
        "doc_id", "source", F.xxhash64(F.lit(4), "doc_id", "text")
    ).collect():
        rate = weights.get(source, 0) / 10 * sum(SIZES.values()) / SIZES[source]
        count, cdf = 0, math.exp(-rate)
        while cdf <= (row_hash % 2**64 >> 11) / 2**53:
            count += 1
            cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        assert copy_counts[doc_id] == count

    # Any contiguous slice of the output should be a representative sample.
    for start in range(0, len(rows) - 1000, 1000):
        assert sum(
            row.source == "plain" for row in rows[start : start + 1000]
        ) == pytest.approx(400, abs=70)


def test_smoothing_sets_target_shares_and_output_is_partition_independent(docs):
    mixed_rows, repartitioned_rows = (
        sorted(map(repr, mix_sources(df).collect()))
        for df in (docs, docs.repartition(7))
    )
    assert [row.split(", target_share")[0] for row in mixed_rows] == [
        row.split(", target_share")[0] for row in repartitioned_rows
    ]
    target_shares = dict(
        mix_sources(docs).select("source", "target_share").distinct().collect()
    )
    assert target_shares["hot"] / target_shares["plain"] == pytest.approx(math.sqrt(3))


def test_source_of_duplicate_rows_meets_target_share_with_unique_shuffle_keys(spark):
    rows = [make_document(n, "ka ki ku") for n in range(6000)] + [
        make_document(None, "ku ki ka", source="mirror")
    ] * 3000
    docs = table(spark, "documents", rows).withColumn(
        "tags", F.create_map(F.lit("kind"), F.lit("plain"))
    )
    mixed_rows, repartitioned_rows = (
        mix_sources(df, {"web": 1, "mirror": 1}).collect()
        for df in (docs, docs.repartition(7))
    )
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 4500, "mirror": 4500}, rel=0.06
    )
    keys = sorted(row.shuffle_key for row in mixed_rows)
    assert len(set(keys)) == len(mixed_rows) and keys == sorted(
        row.shuffle_key for row in repartitioned_rows
    )


def test_mixes_null_empty_large_and_duplicate_documents(spark):
    rows = [
        make_document(None, None, None, None),
        make_document(1, ""),
        make_document(2, "ka " * 500_000),
        make_document(1, ""),
    ]
    docs = table(spark, "documents", rows, clashing=True)
    mixed_rows = mix_sources(docs, smoothing=1, epochs=30).drop("text").collect()
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert copy_counts == pytest.approx({None: 30, 1: 60, 2: 30}, rel=0.5)
    assert all(
        row["row"] == "own" and row.rate == pytest.approx(30) for row in mixed_rows
    )
    assert mix_sources(docs, {"web": 0}).isEmpty()
