"""Word-based language identification with character n-gram backoff (Jauhiainen et al., VarDial 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets the
mean score of its longest n-grams seen in any language. The predicted language has the highest total word score.

No counts are discarded. Frequent entries are broadcast, and only lookup misses need a join: each text's distinct rare
words with their counts, and the rare n-grams of the words that turn out to be OOV.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    unique_counts,
)
from wakeline.llm.frames import unwrap_columns, wrap_columns
from wakeline.llm.words import (
    SLICE_BYTES,
    clean_text,
    hash_strings,
    split_words,
    text_slices,
)
from wakeline.operators.joins import lookup_join, salted_join
from wakeline.operators.versions import deduplicate_by_key
from wakeline.sources.scratch import materialize, materialized

UNDETERMINED = "und"

# Whole words are stored alongside the n-grams under this reserved order.
_WORD_TABLE_ORDER = 0


class LanguageModel(NamedTuple):
    """A fitted model: `languages`, most common first, and sparse `tables` of frequent words and n-grams by order.

    Each table uses a CSR layout: `keys` is sorted, and the entries for key `i` are the slice `bounds[i]:bounds[i + 1]`
    of `language` and `gain`. A gain is a log frequency relative to the floor assigned to languages without the entry.
    For each order whose table was pruned, `rare` holds the pruned keys and their `gains` for all languages.
    """

    languages: list[str]
    tables: dict[int, dict[str, np.ndarray]]
    rare: dict[int, DataFrame]


def fit_languages(
    docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_order: int = 5,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Fit a model by counting the words in labelled documents and their n-grams of up to `max_order` characters.

    At most `max_entries` of the most frequent entries are collected to the driver. The rest stay in a table that is
    materialized for the lifetime of the application, so the limit does not affect predictions. Rows with a null label
    or no words are ignored, and duplicate rows are counted each time.
    """
    examples_df = docs.filter(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("language"),
        clean_text(text_col).alias("text"),
    )
    labels = sorted(
        name for (name,) in examples_df.select("language").distinct().collect()
    )
    if not labels:
        return LanguageModel([], {}, {})
    counts_df = _count_features(examples_df, labels, max_order)
    label_counts_df = counts_df.select(
        "order", F.posexplode("n").alias("label", "n")
    ).filter(F.col("n") > 0)
    stats = (
        label_counts_df.groupBy("order", "label")
        .agg(F.sum("n").alias("total"), F.min("n").alias("least"))
        .collect()
    )
    labels_by_size = [
        label
        for _, label in sorted(
            (-row.total, row.label) for row in stats if row.order == 1
        )
    ]
    if not labels_by_size:
        return LanguageModel([], {}, {})

    floor_counts = np.ones((max_order + 1, len(labels)))
    for row in stats:
        min_frequency = min(
            other.least / other.total for other in stats if other.order == row.order
        )
        floor_counts[row.order, row.label] = row.total * min_frequency / 2
    gains = (
        F.log(
            F.col("n")[label] / F.lit(floor_counts[:, label].tolist())[F.col("order")]
        )
        for label in labels_by_size
    )
    entries_df = counts_df.select(
        "order",
        "key",
        F.array(*map(F.zeroifnull, gains)).cast("array<float>").alias("gains"),
    )

    orders = range(max_order + 1)
    gain_bucket = F.floor(12 * F.array_max("gains"))
    thresholds = _compute_pruning_thresholds(
        entries_df, gain_bucket, max_entries // len(orders)
    )
    is_rare = (
        gain_bucket
        <= F.lit([thresholds.get(order, -1) for order in orders])[F.col("order")]
    )
    frequent = entries_df.filter(~is_rare).toArrow()
    tables = {
        order: _build_sparse_table(
            frequent.filter(pc.field("order") == order), len(labels_by_size)
        )
        for order in orders
    }
    rare_dfs = {
        order: entries_df.filter(is_rare & (F.col("order") == order))
        for order in thresholds
    }
    return LanguageModel([labels[label] for label in labels_by_size], tables, rare_dfs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted `language` and its confidence from 0 to 1, `language_score`. Texts are never truncated.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages. Ties,
    such as for an unseen script, resolve to the most common language. All rows are preserved, including duplicates,
    and empty input gives empty output. Existing columns with the same names are replaced.
    """
    if not model.languages:
        return unwrap_columns(
            wrap_columns(docs), language=F.lit(UNDETERMINED), language_score=F.lit(0.0)
        )
    num_languages = len(model.languages)
    tables_bc = docs.sparkSession.sparkContext.broadcast(model.tables)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch["text"], 2 * SLICE_BYTES):
                yield _score_frequent_words(
                    batch[batch_slice],
                    tables_bc.value[_WORD_TABLE_ORDER],
                    num_languages,
                )

    wrapped_df = wrap_columns(
        docs, digest=F.unhex(F.md5(clean_text(text_col))), text=clean_text(text_col)
    )
    frequent_gains_df = wrapped_df.select("digest", "text").mapInArrow(
        score_batches,
        "digest binary, has_letter boolean, words long, gains array<double>, "
        "rare array<struct<word: string, key: long, n: long>>",
    )
    with materialized(
        frequent_gains_df.withColumn("number", F.monotonically_increasing_id()), "zstd"
    ) as texts_df:
        rare_df = _score_rare_words(
            texts_df.select("number", F.inline("rare")), model, tables_bc
        )
        totals_df = (
            texts_df.select(rare_df.columns)
            .union(rare_df)
            .groupBy("number")
            .agg(_sum_elementwise("gains", num_languages).alias("gains"))
        )
        max_gain = F.array_max("gains")
        temperature = F.sqrt(F.greatest("words", F.lit(1)))
        best_language = F.get(
            F.lit(model.languages), F.array_position("gains", max_gain).cast("int") - 1
        )
        score = 1 / F.aggregate(
            "gains",
            F.lit(0.0),
            lambda acc, gain: acc + F.exp((gain - max_gain) / temperature),
        )
        scored_df = (
            texts_df.filter("has_letter")
            .select("number", "digest", "words")
            .join(totals_df, "number")
        )
        predictions_df = scored_df.select(
            "digest", best_language.alias("best"), score.alias("score")
        )
        predictions_df = materialize(predictions_df.dropDuplicates(["digest"]))

    salted_df = wrapped_df.drop("text").withColumn("draw", F.xxhash64(F.to_json("row")))
    joined_df = lookup_join(
        salted_df, predictions_df, ["digest"], "left", spread_by=["draw"]
    )
    return unwrap_columns(
        joined_df,
        language=F.coalesce("best", F.lit(UNDETERMINED)),
        language_score=F.zeroifnull("score"),
    )


def _count_features(
    examples_df: DataFrame, labels: list[str], max_order: int
) -> DataFrame:
    """Count words and n-grams by `order` and `key`. The array column `n` holds one count per label."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for batch_slice in text_slices(texts, 2 * SLICE_BYTES):
                    words, counts = pc.value_counts(
                        split_words(texts[batch_slice], digits=False).strings()
                    ).flatten()
                    label_idx = np.full(len(counts), labels.index(language.as_py()))
                    yield pa.record_batch(
                        {"label": label_idx, "word": words, "n": counts}
                    )

    def count_hashed_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch["word"]):
                word_counts = _lists_to_matrix(batch["n"][batch_slice], len(labels))
                for order in range(max_order + 1):
                    word_idx, keys = _hash_features(batch["word"][batch_slice], order)
                    keys, key_idx = np.unique(keys, return_inverse=True)
                    sums = np.column_stack(
                        [
                            np.bincount(key_idx, counts[word_idx], len(keys))
                            for counts in word_counts.T
                        ]
                    ).astype(np.int64)
                    orders = np.full(len(keys), order, np.int32)
                    yield pa.record_batch(
                        {"order": orders, "key": keys, "n": _matrix_to_lists(sums)}
                    )

    label_counts = F.array(
        *(
            F.sum(F.when(F.col("label") == i, F.col("n")).otherwise(0))
            for i in range(len(labels))
        )
    )
    words_df = (
        examples_df.mapInArrow(count_words, "label long, word string, n long")
        .groupBy("word")
        .agg(label_counts.alias("n"))
    )
    features_df = words_df.mapInArrow(
        count_hashed_features, "order int, key long, n array<long>"
    )
    return materialize(
        features_df.groupBy("order", "key").agg(
            _sum_elementwise("n", len(labels)).alias("n")
        ),
        "zstd",
    )


def _compute_pruning_thresholds(
    entries_df: DataFrame, gain_bucket: Column, max_per_order: int
) -> dict[int, int]:
    """Return the highest gain bucket to prune for each order with more than `max_per_order` entries."""
    histogram_df = entries_df.groupBy("order", gain_bucket.alias("level")).agg(
        F.sum(F.size(F.array_remove("gains", F.lit(0).cast("float")))).alias("n")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("order").orderBy(F.desc("level"))
    )
    over_limit_df = histogram_df.withColumn("so_far", running_total).filter(
        F.col("so_far") > max_per_order
    )
    return dict(over_limit_df.groupBy("order").max("level").collect())


def _score_rare_words(
    words_df: DataFrame, model: LanguageModel, tables_bc: Broadcast
) -> DataFrame:
    """Return the `gains` of each rare or OOV word, weighted by its count `n`, along with its text id, `number`."""
    num_languages = len(model.languages)
    pruned_orders = sorted(set(model.rare) - {_WORD_TABLE_ORDER})

    def score_oov_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch["word"]):
                yield from _score_ngrams_with_backoff(
                    batch[batch_slice], tables_bc.value, num_languages, pruned_orders
                )

    def weight_by_count(df: DataFrame, divisor: Column | int) -> DataFrame:
        gains = (
            F.col("gains")[i].cast("double") * F.col("n") / divisor
            for i in range(num_languages)
        )
        return df.select("number", F.array(*gains).alias("gains"))

    word_gain_dfs, oov_df = [], words_df
    if _WORD_TABLE_ORDER in model.rare:
        joined_df = salted_join(
            words_df,
            model.rare[_WORD_TABLE_ORDER].drop("order"),
            ["key"],
            "left",
            spread_by=["number"],
        )
        joined_df = materialize(
            joined_df.drop("key").withColumn(
                "word", F.when(F.isnull("gains"), F.col("word"))
            )
        )
        word_gain_dfs = [weight_by_count(joined_df.filter(F.isnull("word")), 1)]
        oov_df = joined_df.filter(F.isnotnull("word"))
    ngrams_df = oov_df.select("number", "word", "n").mapInArrow(
        score_oov_words,
        "number long, word string, n long, order int, gains array<double>, matches long, missing array<long>",
    )
    if pruned_orders:
        rare_ngrams_df = reduce(
            DataFrame.union, (model.rare[order] for order in pruned_orders)
        )
        missing_df = ngrams_df.select(
            "number", "word", "n", "order", F.explode("missing").alias("key")
        )
        matched_df = salted_join(
            missing_df, rare_ngrams_df, ["order", "key"], spread_by=["number", "word"]
        )
        combined_df = ngrams_df.drop("missing").unionByName(
            matched_df.drop("key").withColumn("matches", F.lit(1))
        )
        grouped = combined_df.filter(F.col("matches") > 0).groupBy(
            "number", "word", "n", "order"
        )
        totals_df = grouped.agg(
            _sum_elementwise("gains", num_languages).alias("gains"),
            F.sum("matches").alias("matches"),
        )
        ngrams_df = deduplicate_by_key(totals_df, ["number", "word"], ["order"])
    return reduce(
        DataFrame.union,
        word_gain_dfs,
        weight_by_count(ngrams_df.filter(F.col("matches") > 0), F.col("matches")),
    )


def _sum_elementwise(col_name: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(col_name)[i]) for i in range(size)))


def _score_frequent_words(
    batch: pa.RecordBatch, table: dict, num_languages: int
) -> pa.RecordBatch:
    """Sum each text's `gains` over the words found in `table`, and list the other words and their counts in `rare`."""
    words = split_words(batch["text"], digits=False)
    encoded = words.strings().dictionary_encode()
    dictionary_idx, keys = _hash_features(encoded.dictionary, _WORD_TABLE_ORDER)
    gains, is_known = _look_up_gains(
        table, dictionary_idx, keys, (len(keys), num_languages)
    )
    text_idx, word_idx = words.text_numbers(), encoded.indices.to_numpy()
    totals = np.column_stack(
        [np.bincount(text_idx, gain[word_idx], len(batch)) for gain in gains.T]
    ).astype(float)
    packed_pairs, counts = unique_counts(
        (text_idx << 32 | word_idx)[~is_known[word_idx]]
    )
    text_idx, word_idx = packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
    rare_words = pa.StructArray.from_arrays(
        [encoded.dictionary.take(word_idx), keys[word_idx], counts],
        ["word", "key", "n"],
    )
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "has_letter": pc.match_substring_regex(batch["text"], r"\pL"),
            "words": np.diff(words.offsets),
            "gains": _matrix_to_lists(totals),
            "rare": list_array(
                rare_words,
                counts_to_offsets(np.bincount(text_idx, minlength=len(batch))),
            ),
        }
    )


def _score_ngrams_with_backoff(
    words: pa.RecordBatch, tables: dict, num_languages: int, pruned_orders: list
) -> Iterator[pa.RecordBatch]:
    """Yield each word's `gains` and `matches` per order, backing off until one of its n-grams is found in `tables`.

    For `pruned_orders`, whose tables are incomplete, `missing` lists the n-grams that still need to be looked up.
    """
    for order in range(max(tables), _WORD_TABLE_ORDER, -1):
        word_idx, keys = _hash_features(words["word"], order)
        gains, is_known = _look_up_gains(
            tables[order], word_idx, keys, (len(words), num_languages)
        )
        match_counts = np.bincount(word_idx[is_known], minlength=len(words))
        is_missing = ~is_known & (order in pruned_orders)
        missing_counts = np.bincount(word_idx[is_missing], minlength=len(words))
        result_cols = {
            "order": np.full(len(words), order, np.int32),
            "gains": _matrix_to_lists(gains),
            "matches": match_counts,
            "missing": list_array(keys[is_missing], counts_to_offsets(missing_counts)),
        }
        yield pa.record_batch(
            dict(zip(words.column_names, words.columns)) | result_cols
        ).filter(match_counts + missing_counts > 0)
        words = words.filter(match_counts == 0)


def _look_up_gains(
    table: dict, word_idx: np.ndarray, keys: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word-by-language matrix of summed gains, and a mask of the `keys` found in `table`."""
    positions = np.searchsorted(table["keys"], keys)
    is_known = positions < len(table["keys"])
    is_known[is_known] = table["keys"][positions[is_known]] == keys[is_known]
    starts = table["bounds"][positions[is_known]]
    ends = table["bounds"][positions[is_known] + 1]
    entry_idx = concat_ranges(starts, ends - starts)
    flat_idx = (
        np.repeat(word_idx[is_known], ends - starts) * shape[1]
        + table["language"][entry_idx]
    )
    return (
        np.bincount(flat_idx, table["gain"][entry_idx], shape[0] * shape[1])
        .astype(float)
        .reshape(shape),
        is_known,
    )


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each word or n-gram. Above order 1, words are space-padded on both sides."""
    if order == _WORD_TABLE_ORDER:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padding = " " * (order > 1)
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    counts = np.maximum(lengths - order + 1, 0)
    starts = concat_ranges(np.cumsum(lengths) - lengths, counts)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(order):
        keys = (keys + code_points[starts + offset]) * GOLDEN_GAMMA
    return counts_to_run_ids(counts), mix64(keys).view(np.int64)


def _build_sparse_table(entries: pa.Table, num_languages: int) -> dict[str, np.ndarray]:
    entries = entries.sort_by("key")
    gains = _lists_to_matrix(entries["gains"], num_languages)
    key_idx, language_idx = np.nonzero(gains)
    return {
        "keys": entries["key"].to_numpy(),
        "bounds": counts_to_offsets(np.count_nonzero(gains, axis=1)).astype(np.int32),
        "language": language_idx.astype(np.int32),
        "gain": gains[key_idx, language_idx],
    }


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
