"""Assign neighbouring documents to seeds across the whole corpus.

Each task indexes a shard of the non-seed documents once, then streams blocks of seeds directly from shared storage.
This scores every seed's full text against every document without collecting or broadcasting either side.

Many seeds match the same documents, so each document is offered first to the seed with the highest lift (score divided
by that seed's expected score). A seed accepts its top-ranked offers until its context window is full, and rejected
documents are offered to their next candidate seed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    split_evenly,
    list_array,
    counts_to_offsets,
    slices_by_cost,
)
from wakeline.llm.bm25 import BlockIndex, CorpusStatistics, QueryBlock
from wakeline.llm.files import resolve_filesystem
from wakeline.sources.inputs import estimate_input_bytes
from wakeline.sources.scratch import materialize, create_scratch_folder

# Maximum number of candidate seeds per document, tried in rank order.
MAX_CANDIDATES = 4

_SEEDS_PER_BLOCK = 1024
_SEEDS_PER_GROUP = 16
_TEXTS_PER_INDEX = 8000
_BYTES_PER_FILE = 64 << 20
_CANDIDATE_DTYPE = np.dtype(
    [
        ("lift", np.float32),
        ("seed", np.int64),
        ("room", np.int64),
        ("score", np.float32),
    ]
)


def assign_neighbours_to_seeds(
    seeds: DataFrame,
    others: DataFrame,
    broadcast_stats: Broadcast,
    shard_bytes: int,
    max_per_seed: int,
) -> DataFrame:
    """Return the `draw` of each assigned document in `others`, with its seed's draw as `seed`.

    Both inputs must have their text features computed. Seeds carry their byte capacity in `room`, and `others` carry
    their size in `bytes`. `max_per_seed` is an upper bound on the number of documents that fit in any seed.
    """
    seeds_path = f"{create_scratch_folder(seeds.sparkSession, 'seeds')}/data"
    # Cluster by most frequent word as a proxy for language: scoring blocks of different languages is nearly free.
    partitioned_df = seeds.select(
        "draw", "room", "commonest", "terms"
    ).repartitionByRange("commonest", "draw")
    # Every task opens every file, so write only as many files as the data size requires.
    num_files = 1 + estimate_input_bytes(seeds) // _BYTES_PER_FILE
    partitioned_df.coalesce(num_files).sortWithinPartitions("commonest").write.parquet(
        seeds_path, compression="zstd"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            shard = shard.sort_by("commonest")
            # Arrow would otherwise keep its working memory, which NumPy cannot use.
            pa.default_memory_pool().release_unused()
            yield _select_candidate_seeds(
                shard, _read_seed_blocks(seeds_path), broadcast_stats.value
            )

    schema = "draw long, bytes long, choices array<struct<seed: long, room: long, score: float>>"
    return _resolve_assignments(
        materialize(others.mapInArrow(search_partition, schema)),
        max_per_seed,
        num_files,
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the batches into shards of about `target_bytes` of text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = batch["bytes"].to_numpy()
        for row_slice in slices_by_cost(sizes, target_bytes // 8):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _read_seed_blocks(seeds_path: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(seeds_path)
    for entry in filesystem.get_file_info(pyarrow.fs.FileSelector(path)):
        if entry.base_name.startswith("part-"):
            with pq.ParquetFile(
                entry.path, filesystem=filesystem, buffer_size=1 << 20
            ) as parquet_file:
                yield from parquet_file.iter_batches(
                    _SEEDS_PER_BLOCK, use_threads=False
                )


def _select_candidate_seeds(
    shard: pa.RecordBatch,
    seed_blocks: Iterator[pa.RecordBatch],
    stats: CorpusStatistics,
) -> pa.RecordBatch:
    """Return each document's highest-lift seeds as `choices`, breaking ties by lowest seed draw."""
    bounds = split_evenly(shard.num_rows, _TEXTS_PER_INDEX)
    indexes = [BlockIndex(shard[start:end], stats) for start, end in bounds]
    top_candidates = np.zeros((shard.num_rows, MAX_CANDIDATES), _CANDIDATE_DTYPE)
    for block in seed_blocks:
        block = block.sort_by("draw")
        queries = QueryBlock(block["terms"])
        expected_term_scores = (
            stats.idf(queries.terms) * stats.holders(queries.terms) / stats.texts
        )
        # Smooth with one chance match of a rare term, or the shortest seeds would rank first for every document containing it.
        expected_scores = np.bincount(
            queries.text, np.repeat(expected_term_scores, queries.askers), queries.size
        ) + np.log(stats.texts + 1)
        for index, (start, end) in zip(indexes, bounds, strict=True):
            _update_top_candidates(
                top_candidates[start:end],
                index.block_scores(queries),
                expected_scores.astype(np.float32),
                block,
            )

    is_valid = top_candidates["lift"] > 0
    field_names = _CANDIDATE_DTYPE.names[1:]
    candidates = pa.StructArray.from_arrays(
        [pa.array(top_candidates[name][is_valid]) for name in field_names], field_names
    )
    candidate_lists = list_array(candidates, counts_to_offsets(is_valid.sum(axis=1)))
    return shard.select(["draw", "bytes"]).append_column("choices", candidate_lists)


def _update_top_candidates(
    top_candidates: np.ndarray,
    scores: np.ndarray,
    expected_scores: np.ndarray,
    seeds: pa.RecordBatch,
) -> None:
    """Merge a block's scores into `top_candidates` in place, for the few documents whose candidates it can improve.

    One pass finds the maximum lift in each small group of seeds. A document's top k seeds must be in its top k groups.
    """
    groups = (
        slice(start, start + _SEEDS_PER_GROUP)
        for start in range(0, len(scores), _SEEDS_PER_GROUP)
    )
    group_max_lifts = np.array(
        [(scores[group] / expected_scores[group, None]).max(axis=0) for group in groups]
    )
    max_lifts = group_max_lifts.max(axis=0)
    doc_idx = np.flatnonzero(
        (max_lifts > 0) & (max_lifts >= top_candidates["lift"][:, -1])
    )
    group_starts = (
        np.sort(_top_lift_indices(group_max_lifts.T[doc_idx]), axis=1)
        * _SEEDS_PER_GROUP
    )
    candidate_idx = np.hstack(
        [start[:, None] + np.arange(_SEEDS_PER_GROUP) for start in group_starts.T]
    )
    in_bounds = candidate_idx < len(scores)
    candidate_idx = np.minimum(candidate_idx, len(scores) - 1)
    lifts = (
        scores.take(candidate_idx * scores.shape[1] + doc_idx[:, None])
        / expected_scores[candidate_idx]
        * in_bounds
    )
    top_idx = _top_lift_indices(lifts.copy())
    seed_idx = np.take_along_axis(candidate_idx, top_idx, axis=1)
    new_candidates = np.zeros(top_idx.shape, _CANDIDATE_DTYPE)
    new_candidates["lift"], new_candidates["score"] = (
        np.take_along_axis(lifts, top_idx, axis=1),
        scores[seed_idx, doc_idx[:, None]],
    )
    new_candidates["seed"], new_candidates["room"] = (
        seeds["draw"].to_numpy()[seed_idx],
        seeds["room"].to_numpy()[seed_idx],
    )
    merged = np.hstack([top_candidates[doc_idx], new_candidates])
    top_candidates[doc_idx] = np.take_along_axis(
        merged,
        np.lexsort((merged["seed"], -merged["lift"]))[:, :MAX_CANDIDATES],
        axis=1,
    )


def _top_lift_indices(lifts: np.ndarray) -> np.ndarray:
    """Return the indices of each row's top `MAX_CANDIDATES` lifts, lowest index first on ties. Overwrites those lifts."""
    row_idx = np.arange(len(lifts))
    top_idx = np.empty((len(lifts), min(MAX_CANDIDATES, lifts.shape[1])), np.int64)
    for col_idx in top_idx.T:
        col_idx[:] = lifts.argmax(axis=1)
        lifts[row_idx, col_idx] = -1
    return top_idx


def _resolve_assignments(
    texts: DataFrame, max_per_seed: int, num_files: int
) -> DataFrame:
    """Assign documents to seeds with remaining capacity, in one round per candidate rank.

    Spark also applies the per-seed limit before the shuffle, so very popular seeds do not cause skew.
    """
    seed_window = Window.partitionBy("seed").orderBy("choice", F.desc("score"), "draw")
    preceding_bytes = F.sum("bytes").over(
        seed_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("bytes")
    accepted_df = None
    for candidate_rank in range(MAX_CANDIDATES):
        candidate = F.inline(F.slice("choices", candidate_rank + 1, 1))
        offers_df = texts.select(
            "draw", "bytes", F.lit(candidate_rank).alias("choice"), candidate
        )
        if accepted_df is not None:
            offers_df = offers_df.join(accepted_df, "draw", "left_anti").unionByName(
                accepted_df
            )
        top_offers_df = offers_df.withColumn(
            "rank", F.row_number().over(seed_window)
        ).filter(F.col("rank") <= max_per_seed)
        within_capacity_df = top_offers_df.withColumn(
            "fits", preceding_bytes < F.col("room")
        ).filter("fits")
        accepted_df = materialize(
            within_capacity_df.drop("rank", "fits").coalesce(num_files)
        )
    # Distinct documents can collide on `draw`, in which case they are assigned to the same seed.
    return materialize(
        accepted_df.groupBy("draw").agg(F.min("seed").alias("seed")).coalesce(num_files)
    )
