"""Pack documents into training sequences using lexical retrieval (based on Staniszewski et al., AAAI 2025).

1. Compute per-document term statistics and BM25 corpus statistics in one pass. Hash-sample about one seed per sequence.
2. Score each seed's full text against every index shard and assign neighbours to seeds; see `claims`.
3. Co-locate each seed with its assigned neighbours and distribute unassigned documents evenly. Each task tokenizes its
   documents and greedily fills each seed's context window; see `filling`.

No data that scales with the corpus is collected to the driver. The search is exact and quadratic in corpus size, so
split a very large corpus into groups that should share sequences, such as by source and language, and pack each one.
"""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    binary_array,
    counts_to_offsets,
    concat_ranges,
    split_batches_by_key,
)
from wakeline.llm.bm25 import (
    TERM_STATS_SCHEMA,
    CorpusStatistics,
    InvertedIndex,
    count_document_frequencies,
    compute_term_stats,
    unpack_arrays,
)
from wakeline.llm.claims import assign_neighbours_to_seeds
from wakeline.llm.filling import SequencePacker
from wakeline.llm.repeats import salt_duplicate_rows
from wakeline.llm.tokens import BatchTokenizer
from wakeline.llm.words import SLICE_BYTES, clean_text, text_slices
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import materialized

# Per-document overhead counted towards shard size, which bounds the number of short documents in a shard.
_ROW_BYTES = 64

# Approximate text size of a packing batch. The last sequence in each batch is only partially filled.
_BATCH_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 4096,
    eos_id: int = 2,
    token_bytes: float = 3.0,
    shard_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack it as pieces of sequences of at most `window` tokens.

    Returns one row per piece: the document id, `copy` (1-based index among duplicate rows), `start` and `length` within
    the document's `doc_tokens` tokens, `sequence_id` and `offset` in that sequence, `relevance` (BM25 score against the
    sequence's seed; null for the seed), `claimed` (true if assigned to the seed by the corpus-wide search rather than
    backfilled within the task), and `ids` (little-endian uint32). `tokenizer_path` is a `tokenizers` file on the
    driver. `token_bytes`, the expected bytes per token, only affects the number of seeds and how much text each is
    assigned. `shard_bytes` limits how much data a task holds at a time.

    Null or empty text produces only `eos_id`, and long texts span multiple sequences. Null ids are preserved. Every
    duplicate row is packed, but identical texts share a sequence only if their task has no other documents left. Ties
    are broken by a hash of id and text, so the result is independent of partitioning; documents with colliding hashes
    are still all packed. Empty input returns no rows. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    window_bytes = math.ceil(window * token_bytes)
    texts_df = docs.select(
        F.col(id_col).alias("id"), clean_text(text_col).alias("text")
    )
    salted_df = salt_duplicate_rows(
        texts_df.withColumn("draw", F.xxhash64("id", "text"))
    ).withColumnRenamed("repeat", "copy")
    salted_df = salted_df.withColumns(
        {
            "digest": F.xxhash64("text"),
            "bytes": F.octet_length("text").cast("long") + _ROW_BYTES,
        }
    )

    with materialized(_with_term_stats(salted_df), "zstd") as term_stats_df:
        is_long = F.col("bytes") >= window_bytes
        long_doc_windows = F.when(is_long, F.ceil(F.col("bytes") / window_bytes))
        sum_exprs = (
            F.zeroifnull(F.sum(column))
            for column in ("words", "bytes", long_doc_windows)
        )
        num_docs, num_short_docs, total_words, total_bytes, reserved_windows = (
            term_stats_df.agg(F.count("*"), F.count_if(~is_long), *sum_exprs).first()
        )
        corpus_stats_bc = sc.broadcast(
            CorpusStatistics(
                num_docs, total_words, count_document_frequencies(term_stats_df)
            )
        )
        is_seed = is_long | _is_in_hash_sample(
            "digest",
            (total_bytes / window_bytes - reserved_windows) / max(num_short_docs, 1),
        )
        seeds_df = term_stats_df.filter(is_seed).withColumn(
            "room", window_bytes - F.col("bytes") % window_bytes
        )
        max_neighbours = window_bytes // _ROW_BYTES + 1
        assignments_df = assign_neighbours_to_seeds(
            seeds_df,
            term_stats_df.filter(~is_seed),
            corpus_stats_bc,
            shard_bytes,
            max_neighbours,
        )

    tokenizer_json_bc = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for batch in split_batches_by_key(batches, "batch"):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json_bc.value)
            yield _pieces(batch, tokenizer, corpus_stats_bc.value, window, eos_id)
            # Arrow's memory pool would otherwise retain freed memory that NumPy cannot reuse.
            pa.default_memory_pool().release_unused()

    num_batches = max(1, math.ceil(total_bytes / min(shard_bytes, _BATCH_BYTES)))
    seed = F.when(is_seed, F.col("draw")).otherwise(F.col("seed"))
    batched_df = lookup_join(
        salted_df, assignments_df, ["draw"], "left", spread_by=["id"]
    ).withColumns(
        {
            "seed": seed,
            "batch": F.pmod(F.xxhash64(F.coalesce(seed, "draw")), F.lit(num_batches)),
        }
    )
    num_partitions = max(
        math.ceil(total_bytes / shard_bytes), min(num_batches, sc.defaultParallelism)
    )
    pieces_df = (
        batched_df.repartition(num_partitions, "batch")
        .sortWithinPartitions("batch", "draw")
        .mapInArrow(
            pack_partition,
            f"id {texts_df.schema['id'].dataType.simpleString()}, copy long, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, relevance double, claimed boolean, ids binary",
        )
    )
    return pieces_df.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces_df: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return `sequence_id`, `tokens` and `ids` per sequence, padded to `window` unless `tokens` is a power of two."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_ids = F.rpad("ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def _is_in_hash_sample(hash_col: str, fraction: float) -> Column:
    return F.pmod(hash_col, F.lit(1 << 32)) < fraction * (1 << 32)


def _with_term_stats(df: DataFrame) -> DataFrame:
    def add_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], 4 * SLICE_BYTES):
                metadata = batch[chunk].drop_columns("text")
                stats = compute_term_stats(batch["text"][chunk])
                yield pa.record_batch(
                    metadata.columns + stats.columns,
                    metadata.column_names + stats.column_names,
                )

    schema = f"draw long, digest long, bytes long, {TERM_STATS_SCHEMA}"
    return df.select("draw", "digest", "bytes", "text").mapInArrow(
        add_term_stats, schema
    )


def _pieces(
    batch: pa.RecordBatch,
    tokenizer: BatchTokenizer,
    corpus_stats: CorpusStatistics,
    window: int,
    eos_id: int,
) -> pa.RecordBatch:
    """Pack one batch of documents."""
    encoded = tokenizer.encode(batch["text"])
    term_stats = compute_term_stats(batch["text"])
    token_counts = pc.list_value_length(encoded).to_numpy().astype(np.int64) + 1
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), eos_id
    ).astype("<u4", copy=False)
    index, (terms, offsets) = InvertedIndex(term_stats, corpus_stats), unpack_arrays(
        term_stats["terms"]
    )

    def score_against_seed(seed: int) -> np.ndarray:
        return index.scores(terms[offsets[seed] : offsets[seed + 1]])

    seed_indices = pc.index_in(batch["seed"], batch["draw"]).fill_null(-1).to_numpy()
    pieces = SequencePacker(
        token_counts, batch["digest"].to_numpy(), score_against_seed, window
    ).fill(seed_indices)
    row_idx = pieces["row"]
    length = pieces["length"]
    is_sequence_start = pieces["offset"] == 0
    return pa.record_batch(
        {
            "id": batch["id"].take(row_idx),
            "copy": batch["copy"].take(row_idx),
            "start": pieces["start"],
            "length": length,
            "doc_tokens": token_counts[row_idx],
            "sequence_id": batch["batch"][0].as_py() << 32 | pieces["sequence"],
            "offset": pieces["offset"],
            "relevance": pa.array(pieces["score"], mask=is_sequence_start),
            "claimed": ~is_sequence_start
            & (seed_indices[row_idx] == row_idx[is_sequence_start][pieces["sequence"]]),
            "ids": binary_array(
                token_ids[
                    concat_ranges(
                        counts_to_offsets(token_counts)[row_idx] + pieces["start"],
                        length,
                    )
                ],
                counts_to_offsets(length),
            ),
        }
    )
