"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a weight and a latent factor vector. A text's log odds are the sum of its term weights plus the pairwise
inner products of their vectors, so the model can learn that an insult and the name of a group are more toxic together
than apart. Features are binary (term presence), so a few insults count as much in a long text as in a short one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    counts_to_offsets,
    unique_counts,
)
from wakeline.llm.factorization import (
    TrainingSample,
    fit_factorization_machine,
    sigmoid,
)
from wakeline.llm.words import clean_text, split_words, text_slices
from wakeline.sources.scratch import materialize

# Longer words also emit a prefix of this length as a stem term, so unseen inflections can match known ones.
STEM_BYTES = 6


class ToxicityModel(NamedTuple):
    """Fitted model parameters. Row `i` of `weights` and `factors` corresponds to the hashed term `terms[i]`."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, term_indices = _find_known_terms(texts, self.terms)
        adjusted_weights = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        log_odds = self.bias + np.bincount(
            text_indices, adjusted_weights[term_indices], len(texts)
        )
        for factor in self.factors.T:
            log_odds += (
                0.5 * np.bincount(text_indices, factor[term_indices], len(texts)) ** 2
            )
        return sigmoid(log_odds)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1 for the full text. Null and empty texts score as having no known terms.

    All rows are preserved, including duplicates. Empty input gives empty output. An existing `toxicity` column is
    overwritten.
    """

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probabilities(texts[chunk])
                        for chunk in text_slices(texts)
                    ),
                ]
            )
        )

    # Marked as non-deterministic only so that a downstream filter reuses the column instead of re-evaluating the UDF.
    return docs.withColumn(
        "toxicity", toxicity_udf.asNondeterministic()(clean_text(text_col))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    rank: int = 8,
    penalty: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most `max_examples` labelled documents, up to half from each class, sampled by id hash.

    Any term in the sample can enter the model, on its own or through a pairwise interaction; see `factorization`.
    Training uses about eight bytes per term per example. A higher `penalty` gives a sparser model. The bias is
    corrected for each class's sampling rate, so scores are probabilities over all labelled documents.

    Null labels and ids are ignored, ids with conflicting labels are treated as toxic, and documents are deduplicated.
    Unless both classes are present, the model returns a constant score: 0.25 if no example is toxic, otherwise 0.75.
    """
    doc_labels = materialize(_get_document_labels(docs, labels, id_col, label_col))
    examples = _sample_training_examples(
        docs, doc_labels, id_col, text_col, max_examples, seed
    )
    # Collect one partition at a time, then sort so that the order is independent of partitioning.
    rows = sorted(materialize(examples).toLocalIterator(prefetchPartitions=True))
    sample_size = len(rows)
    sample_toxic = sum(row.toxic for row in rows)
    if sample_toxic in (0, sample_size):
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.log(3 if sample_toxic else 1 / 3),
            np.zeros(0),
            np.zeros((0, rank)),
        )

    sample = TrainingSample(
        [np.frombuffer(row.terms, "<u4") for row in rows],
        np.array([row.toxic for row in rows]),
    )
    del rows
    selected, bias, weights, factors = fit_factorization_machine(
        sample, rank, penalty, seed
    )
    total_docs, total_toxic = doc_labels.agg(F.count("*"), F.count_if("toxic")).first()
    oversampling = (sample_toxic / total_toxic) / (
        (sample_size - sample_toxic) / (total_docs - total_toxic)
    )
    return ToxicityModel(
        sample.terms[selected].astype(np.int64),
        bias - float(np.log(oversampling)),
        weights,
        factors,
    )


def _get_document_labels(
    docs: DataFrame, labels: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Return one `toxic` label for each `id` that has both a document and a label."""
    return (
        labels.select(
            F.col(id_col).alias("id"), (F.col(label_col).cast("int") > 0).alias("toxic")
        )
        .dropna()
        .join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _sample_training_examples(
    docs: DataFrame,
    doc_labels: DataFrame,
    id_col: str,
    text_col: str,
    max_examples: int,
    seed: int,
) -> DataFrame:
    """Draw a stratified sample and return each document's `toxic` label and distinct `terms`."""
    toxic_sample, non_toxic_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("id", F.lit(seed)), "id")
        .limit(max_examples // 2)
        for label in (True, False)
    )
    texts = docs.select(F.col(id_col).alias("id"), clean_text(text_col).alias("text"))
    sampled_docs = texts.join(F.broadcast(toxic_sample.union(non_toxic_sample)), "id")

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_slices(batch["text"]):
                chunk = batch[chunk_slice]
                text_indices, terms = _distinct_pairs(*_hash_terms(chunk["text"]))
                offsets = counts_to_offsets(
                    np.bincount(text_indices, minlength=chunk.num_rows)
                )
                yield chunk.select(["id", "toxic"]).append_column(
                    "terms", binary_array(terms.astype("<u4"), offsets)
                )

    id_type = texts.schema["id"].dataType.simpleString()
    examples = sampled_docs.mapInArrow(
        extract_terms, f"id {id_type}, toxic boolean, terms binary"
    )
    return examples.groupBy("id", "toxic").agg(F.max("terms").alias("terms")).drop("id")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit hash of every word and stem occurrence."""
    words = split_words(texts)
    text_indices = words.text_numbers()
    has_stem = words.lengths > STEM_BYTES
    hashes = np.concatenate(
        [words.hashes(), words.hashes(STEM_BYTES)[has_stem] * GOLDEN_GAMMA]
    )
    return np.concatenate([text_indices, text_indices[has_stem]]), (
        hashes >> np.uint64(32)
    ).view(np.int64)


def _distinct_pairs(
    text_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = unique_counts(text_indices << 32 | terms)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _look_up_term_indices(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `terms`, or `len(terms)` if it is not found."""
    return (
        pc.index_in(pa.array(hashes), pa.array(terms)).fill_null(len(terms)).to_numpy()
    )


def _find_known_terms(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, hashes = _hash_terms(texts)
    term_indices = _look_up_term_indices(hashes, terms)
    is_known = term_indices < len(terms)
    return _distinct_pairs(text_indices[is_known], term_indices[is_known])
