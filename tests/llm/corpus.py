"""Builders for test corpus rows. All languages, texts, insults, hosts and vectors in these tests are synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, frame_of

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni ra ri".split(),
    "lo": "lo mé von dre eux ché bou ain ël gue".split(),
    "zh": "жи вы ша до ло ре му ба ст не".split(),
}
INSULTS = ("blorf", "gnarg", "snivvel", "wugsnout")

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "node",
    "digest",
    "_salt",
    "bucket",
    "host",
    "page",
    "draw",
    "rate",
    "copy",
    "kept",
    "vector",
)


def words(rng: Random, count: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def generate_text(rng: Random, num_words: int, lang: str = "ka") -> str:
    return " ".join(words(rng, num_words, lang)).capitalize() + "."


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "ka",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def table(
    spark: SparkSession, name: str, rows: Sequence[dict], clashing: bool = False
) -> DataFrame:
    df = frame_of(spark, rows, SCHEMAS[name])
    return (
        df.selectExpr("*", *(f"'own' AS `{column}`" for column in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def write_corpus(data_dir, **rows_by_table: Sequence[dict]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def strings(texts: Sequence[str]) -> pa.Array:
    return pa.array(texts, pa.string())


def reference_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
