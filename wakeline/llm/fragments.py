"""A monoid for merging per-chunk token alignments into the alignment of a long document.

A chunk holds the tokens from both tokenizers that end within one byte range. A shared boundary is an offset at which
both tokenizers end a token. The chunk's *fragment* has an open `prefix` up to the first shared boundary, `closed` spans
of complete alignment groups, and an open `suffix` after the last shared boundary. With no shared boundary, the whole
chunk is the prefix and the suffix is null. Composing two fragments merges the left suffix and the right prefix into a
closed span. Composition is associative, so adjacent fragments can be combined with a tree reduction.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wakeline.llm.vocabularies import Vocabulary

# Packed token ids from both tokenizers. A prefix's start offset is unknown, so it is set to 0, which is correct for
# the prefix of a whole document.
_SPAN_SCHEMA = "struct<start: long, a: binary, b: binary>"
FRAGMENT_SCHEMA = f"struct<prefix: {_SPAN_SCHEMA}, closed: array<{_SPAN_SCHEMA}>, suffix: {_SPAN_SCHEMA}>"


def empty_fragment() -> Column:
    """Return a fragment with no tokens, the identity element for `compose`."""
    return F.struct(
        F.struct(F.lit(0), F.lit(b""), F.lit(b"")), F.array(), F.lit(None)
    ).cast(FRAGMENT_SCHEMA)


def compose(left: Column, right: Column) -> Column:
    """Merge the fragments of two adjacent byte ranges."""
    boundary_span = _concat_spans(left["suffix"], right["prefix"])
    return (
        F.when(
            left["suffix"].isNull(),
            right.withField("prefix", _concat_spans(left["prefix"], right["prefix"])),
        )
        .when(right["suffix"].isNull(), left.withField("suffix", boundary_span))
        .otherwise(
            _make_fragment(
                left["prefix"],
                F.concat(left["closed"], F.array(boundary_span), right["closed"]),
                right["suffix"],
            )
        )
    )


def build_chunk_fragments(
    chunks_df: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> DataFrame:
    """Replace each chunk's packed token ids (`a`, `b`) and start offsets (`a_start`, `b_start`) with a `fragment`."""
    passthrough_df = chunks_df.drop("a", "b", "a_start", "b_start")
    schema = StructType([*passthrough_df.schema]).add(
        "fragment", StructType.fromDDL(FRAGMENT_SCHEMA)
    )
    passthrough_cols = passthrough_df.columns
    fragment_type = to_arrow_type(schema["fragment"].dataType)
    sides = {
        "a": (vocab_a.id_type, vocab_a.lengths),
        "b": (vocab_b.id_type, vocab_b.lengths),
    }

    def build_fragment(chunk: dict) -> dict:
        ids = {
            side: np.frombuffer(chunk[side], id_type)
            for side, (id_type, _) in sides.items()
        }
        ends = {
            side: chunk[f"{side}_start"] + np.cumsum(lengths[ids[side]])
            for side, (_, lengths) in sides.items()
        }

        def build_span(start: int, end: float) -> dict:
            span_ids = {
                side: ids[side][(start < ends[side]) & (ends[side] <= end)].tobytes()
                for side in sides
            }
            return {"start": int(start)} | span_ids

        boundaries = np.intersect1d(ends["a"], ends["b"], assume_unique=True)
        if not len(boundaries):
            return {"prefix": build_span(0, np.inf), "closed": [], "suffix": None}
        closed = (
            [build_span(boundaries[0], boundaries[-1])] if len(boundaries) > 1 else []
        )
        return {
            "prefix": build_span(0, boundaries[0]),
            "closed": closed,
            "suffix": build_span(boundaries[-1], np.inf),
        }

    def add_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fragments = pa.array(
                [
                    build_fragment(chunk)
                    for chunk in batch.drop_columns(passthrough_cols).to_pylist()
                ],
                fragment_type,
            )
            yield batch.select(passthrough_cols).append_column("fragment", fragments)

    return chunks_df.mapInArrow(add_fragments, schema)


def tree_reduce(
    fragments_df: DataFrame, keys: list[str], max_fragments: int, fan_in: int
) -> DataFrame:
    """Reduce each key's fragments to one, in `place` order, composing at most `fan_in` at a time in any task.

    `place` is a zero-based index and must be less than `max_fragments`.
    """
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "fragment")))[
        "fragment"
    ]
    while max_fragments > 1:
        grouped = fragments_df.groupBy(
            *keys, F.floor(F.col("place") / fan_in).alias("parent")
        )
        composed_df = grouped.agg(
            F.aggregate(sorted_fragments, empty_fragment(), compose).alias("fragment")
        )
        fragments_df = composed_df.withColumnRenamed("parent", "place")
        max_fragments = -(-max_fragments // fan_in)
    return fragments_df.select(*keys, "fragment")


def _concat_spans(left: Column, right: Column) -> Column:
    return F.struct(
        left["start"].alias("start"),
        *(F.concat(left[side], right[side]).alias(side) for side in "ab"),
    )


def _make_fragment(prefix: Column, closed: Column, suffix: Column) -> Column:
    return F.struct(
        prefix.alias("prefix"), closed.alias("closed"), suffix.alias("suffix")
    )
