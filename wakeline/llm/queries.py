"""Queries that run each corpus operator on its full input table. Each takes a SparkSession and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import warc
from wakeline.llm.alignment import align_tokens, compute_alignment_metrics
from wakeline.llm.embedding_duplicates import find_embedding_duplicates
from wakeline.llm.extraction import extract_main_text
from wakeline.llm.language import fit_languages, identify_languages
from wakeline.llm.mixing import mix_sources
from wakeline.llm.near_duplicates import cluster_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.search import quantize, top_k_search
from wakeline.llm.tables import default_tokenizer, read_table
from wakeline.llm.toxicity import fit_toxicity, score_toxicity
from wakeline.llm.url_filter import Rule, filter_urls, url_path
from wakeline.operators.joins import lookup_join
from wakeline.sources.scratch import create_scratch_folder

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation.

    Pages are joined to document labels using the first number in the URL path as the document id. A page is flagged as
    bad if its document is labelled toxic or low quality.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    )
    keyed_pages_df = pages_df.withColumn(
        "doc_id",
        F.regexp_extract(url_path(F.col("url")), r"/(\d+)", 1).try_cast("long"),
    )
    labelled_pages_df = lookup_join(
        keyed_pages_df, labels_df, ["doc_id"], spread_by=["page_id"]
    )
    return filter_urls(pages_df, labelled_pages_df, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    )


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *position_cols, "copy", "relevance"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(4, 2)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, quantizing to steps of 1/256."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k_search(vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), 5)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archive_dir = create_scratch_folder(spark, "archive")
    index_df = warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.resolve_revisits(
        warc.read_records(index_df, archive_dir).drop("url", "payload")
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine similarity of at least 0.9."""
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return find_embedding_duplicates(vectors_df, 0.9).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and measure how common the aligned pairs are."""
    tokenizer_paths = default_tokenizer("byte_bpe_50k.json"), default_tokenizer(
        "piece_bpe_32k.model"
    )
    return compute_alignment_metrics(
        align_tokens(read_table(spark, data_dir, "documents"), *tokenizer_paths)
    )
