"""Aligning the tokens of two tokenizers by their bytes, as distilling one model into another needs.

Offsets at which both tokenizers, A and B, end a token cut a text into *groups*. An A token and a B token whose bytes
overlap form a *link*. Counted over the corpus, links tell which A token best stands for each B token.

A document is encoded once and cut into chunks by byte range. Those of a long one go to different tasks, each keeps the
groups that it can close, and only their open ends meet in a tree; see `fragments`. A document of one chunk has no open
end. The result is a table of *runs* of whole groups, from which everything else is computed run by run.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    run_sums,
    slices_by_cost,
    unique_counts,
)
from wakeline.llm.counts import top_frequency_filter
from wakeline.llm.fragments import build_chunk_fragments, empty_fragment, tree_reduce
from wakeline.llm.vocabularies import PairEncoder, Vocabulary
from wakeline.llm.words import SLICE_BYTES, clean_text, text_slices
from wakeline.sources.scratch import materialize


class Alignment(NamedTuple):
    """`runs` of whole groups, which last as long as the application, and the two `vocabularies`.

    A run has its input row's number, `document`, and its `id`; whether it is the `whole` document; the byte at which it
    `start`s; and the packed ids `a` and `b`.
    """

    runs: DataFrame
    vocabularies: Broadcast
    id_col: str

    @property
    def id_type(self) -> str:
        return self.runs.schema["id"].dataType.simpleString()


class _Links(NamedTuple):
    """The links of several runs. Link `i` joins the tokens `a[at_a[i]]` and `b[at_b[i]]`, and may close a group."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    closes: np.ndarray

    def pairs(self) -> np.ndarray:
        return self.b[self.at_b].astype(np.int64) << 32 | self.a[self.at_a]

    def group_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each group begins among the tokens of A and of B, and where the last one ends."""
        last = np.flatnonzero(self.closes)
        return np.append(0, self.at_a[last] + 1), np.append(0, self.at_b[last] + 1)


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str,
    tokenizer_b: str,
    *,
    chunk_bytes: int = 32_768,
    fan_in: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Alignment:
    """Encode a space and each whole text with two tokenizer files, without special tokens, and align the tokens.

    `chunk_bytes` and `fan_in` only spread the work of long texts; the groups don't depend on them. A text that is null
    or empty, or whose bytes either tokenizer doesn't reproduce, has no tokens. Every row is a document of its own, even
    if its id is null or repeated. An empty table gives no runs, and other columns are ignored.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be positive and fan_in at least 2")
    a = Vocabulary.load(tokenizer_a)
    b = Vocabulary.load(tokenizer_b)
    vocabularies = docs.sparkSession.sparkContext.broadcast((a, b))
    rows = docs.select(
        F.monotonically_increasing_id().alias("document"),
        F.col(id_col).alias("id"),
        clean_text(text_col).alias("text"),
    )
    chunks = materialize(_tokenize_into_chunks(rows, vocabularies, chunk_bytes), "zstd")
    is_whole = F.col("chunks") == 1
    start = F.col("a_start").alias("start")
    runs = chunks.where(is_whole).select(
        "document", "id", is_whole.alias("whole"), start, "a", "b"
    )

    most = chunks.agg(F.max("chunks")).first()[0] or 1
    if most > 1:
        leaves = materialize(
            build_chunk_fragments(
                chunks.where(~is_whole).repartition("document", "place"), a, b
            ),
            "zstd",
        )
        open_ends = leaves.withColumn(
            "fragment",
            F.col("fragment").withField("closed", empty_fragment()["closed"]),
        )
        roots = materialize(tree_reduce(open_ends, ["document", "id"], most, fan_in))
        closed = F.col("fragment.closed")
        for fragments, spans in (
            (leaves, closed),
            (roots, F.array_prepend(closed, F.col("fragment.prefix"))),
        ):
            runs = runs.unionByName(
                fragments.select(
                    "document", "id", F.lit(False).alias("whole"), F.inline(spans)
                )
            )
    return Alignment(runs, vocabularies, id_col)


def get_token_groups(alignment: Alignment) -> DataFrame:
    """One row per group: the id, the bytes from `start` up to `end` of space and text, `a_ids` and `b_ids`."""
    vocabularies = alignment.vocabularies

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, links in _iter_linked_batches(batches, *vocabularies.value):
            first_a, first_b = links.group_bounds()
            run = np.searchsorted(links.a_bounds, first_a[:-1], "right") - 1
            offsets = counts_to_offsets(vocabularies.value[0].lengths[links.a])
            shift = (runs["start"].to_numpy() - offsets[links.a_bounds[:-1]])[run]
            yield pa.record_batch(
                {
                    "id": runs["id"].take(run),
                    "start": offsets[first_a[:-1]] + shift,
                    "end": offsets[first_a[1:]] + shift,
                    "a_ids": list_array(links.a.astype(np.int32), first_a),
                    "b_ids": list_array(links.b.astype(np.int32), first_b),
                }
            )

    schema = f"id {alignment.id_type}, start long, end long, a_ids array<int>, b_ids array<int>"
    return alignment.runs.mapInArrow(groups, schema).withColumnRenamed(
        "id", alignment.id_col
    )


def count_links(alignment: Alignment) -> DataFrame:
    """For each linked `a_id` and `b_id`, their `links` in the whole corpus, and whether that `is_best` for the B id.

    Ties are all best.
    """
    vocabularies = alignment.vocabularies

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links in _iter_linked_batches(batches, *vocabularies.value):
            yield pa.record_batch(list(unique_counts(links.pairs())), ["pair", "links"])

    counted = alignment.runs.select("a", "b").mapInArrow(count, "pair long, links long")
    counts = materialize(
        counted.groupBy("pair").agg(F.sum("links").alias("links"))
    ).select(
        F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("a_id"),
        F.shiftright("pair", 32).cast("int").alias("b_id"),
        "links",
    )
    highest = counts.groupBy("b_id").agg(F.max("links").alias("highest"))
    is_best = (F.col("links") == F.col("highest")).alias("is_best")
    return counts.join(highest, "b_id").select("a_id", "b_id", "links", is_best)


def compute_alignment_metrics(
    alignment: Alignment, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """One row per input row, with how its tokens align and how usual its links are.

    `n_a`, `n_b`, `n_groups` and `n_links` count its tokens, groups and links. Over its links, `n_best` counts those
    that are best in `link_counts`, and `count_sum` adds up their counts. `groups_sha256` is the digest of its groups,
    written as `a1,a2|b1;a3|b2,b3`. A document without tokens has zeros and an empty string.

    Tasks hold the counts of the most frequent pairs, at most `max_broadcast_pairs`. The other links are joined.
    """
    measures = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    parts = _compute_run_metrics(alignment, max_broadcast_pairs).unionByName(
        _digests(alignment), allowMissingColumns=True
    )
    totals = parts.groupBy("document").agg(
        F.max("id").alias(alignment.id_col),
        *(F.sum(name).alias(name) for name in measures),
        F.max("groups_sha256").alias("groups_sha256"),
    )
    return totals.select(totals.columns[1:])


def _tokenize_into_chunks(
    rows: DataFrame, vocabularies: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Each document's `chunks`: at `place` are the tokens that end in that range, and the bytes at which they start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            for part in text_slices(batch["text"], 4 * SLICE_BYTES):
                encoder = encoder or PairEncoder(*vocabularies.value)
                sides = {}
                for side, vocabulary, encoded in zip(
                    "ab", vocabularies.value, encoder.encode(batch["text"][part])
                ):
                    ids = encoded.values.to_numpy()
                    offsets = counts_to_offsets(vocabulary.lengths[ids])
                    texts = offsets[encoded.offsets.to_numpy()]
                    counts = np.maximum(-(-np.diff(texts) // chunk_bytes), 1)
                    text, place = counts_to_run_ids(counts), concat_ranges(
                        np.zeros_like(counts), counts
                    )
                    first = (
                        np.searchsorted(
                            offsets, texts[text] + place * chunk_bytes, "right"
                        )
                        - 1
                    )
                    sides[f"{side}_start"] = offsets[first] - texts[text]
                    sides[side] = binary_array(ids, np.append(first, len(ids)))
                own = {
                    name: batch[name][part].take(text) for name in ("document", "id")
                }
                yield pa.record_batch(
                    own | {"chunks": counts[text], "place": place} | sides
                )
                pa.default_memory_pool().release_unused()

    return rows.mapInArrow(
        cut,
        f"document long, id {rows.schema['id'].dataType.simpleString()}, chunks long, place long, "
        "a_start long, a binary, b_start long, b binary",
    )


def _iter_linked_batches(
    batches: Iterator[pa.RecordBatch], a: Vocabulary, b: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, _Links]]:
    """Slices of runs with their links. There is one link for each offset at which either tokenizer ends a token."""
    a_lengths, b_lengths = a.lengths, b.lengths
    for batch in batches:
        for part in slices_by_cost(
            pc.binary_length(batch["a"]).to_numpy() + 16, SLICE_BYTES
        ):
            (a_ids, a_bounds), (b_ids, b_bounds) = a.unpack(batch["a"][part]), b.unpack(
                batch["b"][part]
            )
            a_ends = np.cumsum(a_lengths[a_ids])
            b_ends = np.cumsum(b_lengths[b_ids])
            ends = np.zeros(1 + a_ends[-1:].sum(), np.uint8)
            ends[a_ends] = 1
            ends[b_ends] += 2
            kinds = ends[np.flatnonzero(ends != 0)]
            at_a = counts_to_offsets(kinds & 1)[:-1]
            at_b = counts_to_offsets(kinds >> 1)[:-1]
            yield batch[part], _Links(
                a_ids, b_ids, a_bounds, b_bounds, at_a, at_b, kinds == 3
            )


def _compute_run_metrics(alignment: Alignment, max_broadcast_pairs: int) -> DataFrame:
    """What each run, and each link that is too rare to be held by its task, adds to the measures of its `document`."""
    pair = (F.shiftleft(F.col("b_id").cast("long"), 32) + F.col("a_id")).alias("pair")
    counts = materialize(count_links(alignment).select(pair, "links", "is_best"))
    is_frequent = top_frequency_filter(counts, "links", max_broadcast_pairs)
    frequent = alignment.runs.sparkSession.sparkContext.broadcast(
        counts.where(is_frequent).toArrow()
    )
    vocabularies = alignment.vocabularies

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent.value["pair"].to_numpy())
        # A pair that the index lacks is found at -1, and counts as nothing here.
        count, is_best = (
            np.append(frequent.value[name].to_numpy(), 0)
            for name in ("links", "is_best")
        )
        for runs, links in _iter_linked_batches(batches, *vocabularies.value):
            pairs = links.pairs()
            bounds = np.searchsorted(links.at_a, links.a_bounds)
            found = index.get_indexer(pairs)
            rare = np.flatnonzero(found < 0)
            yield pa.record_batch(
                {
                    "document": runs["document"],
                    "id": runs["id"],
                    "n_a": np.diff(links.a_bounds),
                    "n_b": np.diff(links.b_bounds),
                    "n_groups": run_sums(links.closes, bounds),
                    "n_links": np.diff(bounds),
                    "n_best": run_sums(is_best[found], bounds),
                    "count_sum": run_sums(count[found], bounds),
                    "rare": list_array(pairs[rare], np.searchsorted(rare, bounds)),
                }
            )

    measured = materialize(
        alignment.runs.mapInArrow(
            measure,
            f"document long, id {alignment.id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
            "count_sum long, rare array<long>",
        )
    )
    rare = measured.select("document", F.explode("rare").alias("pair")).join(
        counts.where(~is_frequent), "pair"
    )
    joined = rare.select(
        "document",
        F.col("is_best").cast("long").alias("n_best"),
        F.col("links").alias("count_sum"),
    )
    return measured.drop("rare").unionByName(joined, allowMissingColumns=True)


def _digests(alignment: Alignment) -> DataFrame:
    """Each document's `groups_sha256`. The runs of a long one stream through the hash in order."""
    vocabularies = alignment.vocabularies
    schema = pa.schema({"document": pa.int64(), "groups_sha256": pa.string()})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.array(
            np.arange(max(len(own.spellings) for own in vocabularies.value))
        ).cast(pa.string())
        written = pa.concat_arrays(
            [pc.binary_join_element_wise(mark, numbers, "") for mark in ",|;"]
        )
        hashes = {}
        for runs, links in _iter_linked_batches(batches, *vocabularies.value):
            text, bounds = _serialize_groups(links, written)
            for document, (start, end) in zip(
                runs["document"].to_pylist(), pairwise(bounds), strict=True
            ):
                if document in hashes:
                    hashes[document].update(text[start:end])
                else:
                    hashes[document] = (
                        hashlib.sha256(text[start + 1 : end]) if end > start else None
                    )
            unfinished = hashes.popitem()
            yield finished(hashes)
            hashes = dict([unfinished])
        yield finished(hashes)

    def finished(hashes: dict) -> pa.RecordBatch:
        return pa.record_batch(
            [list(hashes), [own.hexdigest() if own else "" for own in hashes.values()]],
            schema,
        )

    runs = alignment.runs.drop("id")
    parts = (
        runs.where(~F.col("whole"))
        .repartition("document")
        .sortWithinPartitions("document", "start")
    )
    columns = "document long, groups_sha256 string"
    return (
        runs.where("whole")
        .mapInArrow(digest, columns)
        .union(parts.mapInArrow(digest, columns))
    )


def _serialize_groups(
    links: _Links, written: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Every group as `;a1,a2|b1`, and where each run begins in that text. `written` has all ids after `,`, `|`, `;`."""
    (first_a, first_b), size = links.group_bounds(), len(written) // 3
    entries = np.empty(len(links.a) + len(links.b), np.int32)
    entries[concat_ranges(first_a[:-1] + first_b[:-1], np.diff(first_a))] = links.a
    entries[concat_ranges(first_a[1:] + first_b[:-1], np.diff(first_b))] = links.b
    entries[first_a[:-1] + first_b[:-1]] += 2 * size
    entries[first_a[1:] + first_b[:-1]] += size
    text, offsets = binary_buffers(written.take(entries))
    return text, offsets[links.a_bounds + links.b_bounds]
