"""Access to the corpus tables, each stored as a `<name>.parquet` file or directory under one data directory."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages`, `embeddings` or `conversations`, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file in `$TOKENIZER_DIR`. Defaults to the word-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
