"""Test that BM25 document frequencies are exact and use little memory when collected to the driver."""

from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import generate_text, strings
from wakeline.llm import bm25


def test_document_frequencies_are_exact_and_use_little_driver_memory(
    spark, monkeypatch
):
    rng, collected = Random(3), []
    term_stats = bm25.compute_term_stats(
        strings([f"everywhere {generate_text(rng, 30)}" for _ in range(300)])
    )
    df = spark.createDataFrame(pa.Table.from_batches([term_stats])).repartition(3)
    to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )

    doc_freqs = bm25.count_document_frequencies(df)
    assert np.array_equal(
        doc_freqs,
        np.bincount(
            bm25.unpack_arrays(term_stats["terms"])[0] % bm25.NUM_HASH_BUCKETS,
            minlength=bm25.NUM_HASH_BUCKETS,
        ),
    )
    assert doc_freqs.max() >= 300 and sum(table.nbytes for table in collected) < 1 << 20
