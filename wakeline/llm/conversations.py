"""Repair the turn structure of chat transcripts with minimum-cost edits and report the changes.

Rows are range-partitioned, sorted and split into bounded *segments* (identified by the `stretch` column), so large
conversations are distributed across tasks. Most conversations fit in one segment and are planned without another
shuffle. For the rest, each segment is summarized as a single step, the same search runs over those steps to find the
state at every boundary, and the segments are then planned in parallel. See `turn_order` for the search.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wakeline.llm.arrays import list_array, run_bounds
from wakeline.llm.turn_order import (
    OTHER,
    REMOVED,
    START,
    EditCosts,
    Transition,
    RepairPlanner,
    Step,
    find_min_cost_paths,
    apply_edits,
)
from wakeline.llm.words import clean_text
from wakeline.sources.scratch import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_PLAN_CACHE_SIZE = 256

# Spark samples range partitioning keys on the driver, so the sort key includes only a prefix of the text.
_SORT_PREFIX_LENGTH = 64


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    stretch_rows: int = 4096,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Keep, delete, relabel and insert turns at minimum cost so that role initials match `(s?(ua)+)?`.

    A row's fault is the first match among blank (whitespace only), duplicate (same role and text as an earlier row)
    and truncated (not ending in `.`, `!` or `?`). Blank and duplicate rows are always deleted; inserted turns have
    empty text. Cost ties are broken by the lexicographic order of the edits.

    Returns one row per segment of at most `stretch_rows` rows, as input for `get_repaired_turns` and
    `build_repair_report`. Segment boundaries do not affect the output of either. Rows are ordered by turn (nulls
    first), role, the first 64 characters of the text and the text hash. Fault checks always use the full text.

    A null role or text is treated as empty, and rows with a null id form one conversation. Repeated rows count as
    duplicates. Empty input produces an empty result, and other columns are ignored.
    """
    normalized = turns.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        clean_text(role_col).alias("role"),
        clean_text(text_col).alias("text"),
    )
    segments = materialize(_split_into_segments(normalized, stretch_rows), "zstd")
    partials = segments.where(~F.col("whole"))
    flagged = materialize(_flag_cross_segment_duplicates(partials))
    with_states = flagged.select("stretch", "faults").join(
        _compute_boundary_states(flagged, costs), "stretch"
    )
    resolved = partials.drop("faults").join(materialize(with_states), "stretch")
    combined = (
        segments.where("whole")
        .withColumn("entry", F.lit(START))
        .unionByName(resolved, allowMissingColumns=True)
    )

    def build_turn(turn: Column) -> Column:
        source = F.get("rows", turn["row"])
        return F.struct(
            source["turn"].alias("turn"),
            F.coalesce(turn["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            turn["edit"].alias("edit"),
        )

    planned = combined.withColumn("plan", _plan_repair(costs))
    base_cols = ("conv_id", "stretch", "whole", "rows", "initials", "faults")
    return planned.select(
        *base_cols,
        "plan.audit",
        "plan.cost",
        F.transform("plan.turns", build_turn).alias("repaired"),
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return repaired turns as `conv_id`, zero-based `position`, original `turn` if any, `role`, `text` and `edit`."""
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = segments.where(~F.col("whole"))
    sizes = partials.select("conv_id", "stretch", F.size("repaired").alias("size"))
    with_offsets = partials.join(
        sizes.select("stretch", F.sum("size").over(preceding).alias("before")),
        "stretch",
    )
    combined = segments.where("whole").unionByName(
        with_offsets, allowMissingColumns=True
    )
    turns = combined.select("conv_id", "before", F.posexplode("repaired"))
    return turns.select(
        "conv_id",
        (F.coalesce("before", F.lit(0)) + F.col("pos")).alias("position"),
        "col.*",
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return one row per conversation summarizing its faults and the applied edits.

    `gaps` counts missing turn numbers between the minimum and maximum. `blank`, `duplicate` and `truncated` count the
    rows with each fault, and `illegal` counts adjacent rows whose role initials aren't `su`, `ua` or `au`. `audit`
    lists the edit initials, `cost` is their total cost, and `repaired_sha256` hashes the result as `role:text` lines.
    """
    turn_numbers = F.array_compact(F.array_distinct("rows.turn"))
    segment_stats = segments.select(
        "conv_id",
        "stretch",
        "audit",
        "cost",
        (F.length("initials") - 1 - _count_valid_transitions(F.col("initials"))).alias(
            "illegal"
        ),
        F.left("initials", F.lit(1)).alias("first_initial"),
        F.right("initials", F.lit(1)).alias("last_initial"),
        F.size(turn_numbers).alias("turns"),
        F.array_min(turn_numbers).alias("least"),
        F.array_max(turn_numbers).alias("greatest"),
        *(
            F.size(F.filter("faults", F.lit(fault).eqNullSafe)).alias(fault)
            for fault in FAULTS
        ),
        F.when(F.col("whole"), F.sha2(_transcript(), 256)).alias("repaired_sha256"),
    )
    window = Window.partitionBy("conv_id").orderBy("stretch")
    overlaps_previous = F.lag("greatest").over(window) == F.col("least")
    boundary_initials = F.concat(F.lag("last_initial").over(window), "first_initial")
    segment_stats = segment_stats.withColumns(
        {
            "turns": F.col("turns") - F.when(overlaps_previous, 1).otherwise(0),
            "illegal": F.col("illegal")
            + F.zeroifnull(1 - _count_valid_transitions(boundary_initials)),
        }
    )

    turn_span = F.max("greatest").cast("decimal(21, 0)") - F.min("least") + 1
    report = segment_stats.groupBy("conv_id").agg(
        F.coalesce(turn_span - F.sum("turns"), F.lit(0)).try_cast("long").alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("stretch", "audit")))["audit"], ""
        ).alias("audit"),
        F.max("repaired_sha256").alias("repaired_sha256"),
    )
    digests = _compute_streaming_digests(segments.where(~F.col("whole")))
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return joined.withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", "digest")
    ).select(report.columns)


def _count_valid_transitions(initials: Column) -> Column:
    return F.regexp_count(initials, F.lit("[sa](?=u)|u(?=a)"))


def _split_into_segments(df: DataFrame, stretch_rows: int) -> DataFrame:
    """Group consecutive `rows` of a conversation into segments, with their `initials` and `faults`.

    Segment ids (`stretch`) follow row order. A segment is flagged `whole` when other conversations precede and follow
    it in the same chunk, which guarantees that it is a complete conversation. All others are treated as partial.
    """
    sort_keys = (
        "conv_id",
        "turn",
        "role",
        F.substring("text", 1, _SORT_PREFIX_LENGTH),
        F.xxhash64("text"),
    )
    initial = F.substring("role", 1, 1)
    last_char = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    # Including the source partition id lets Spark split a range even when all its rows are identical.
    partitioned = df.withColumn("source", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "source"
    )
    numbered = partitioned.sortWithinPartitions(*sort_keys).select(
        "conv_id",
        F.monotonically_increasing_id().alias("stretch"),
        F.struct("turn", "role", "text").alias("row"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER).alias("initial"),
        F.when(last_char == "", BLANK)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
        .alias("fault"),
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, stretch_rows):
                chunk = batch.slice(offset, stretch_rows)
                keys = [
                    _dictionary_encode(values)
                    for values in (chunk["conv_id"], *chunk["row"].flatten()[1:])
                ]
                faults = chunk["fault"].to_numpy(zero_copy_only=False)
                is_duplicate = faults != BLANK
                is_duplicate[
                    np.unique(
                        np.ravel_multi_index(keys, [chunk.num_rows] * 3),
                        return_index=True,
                    )[1]
                ] = False
                bounds = run_bounds(keys[0])
                yield pa.record_batch(
                    {
                        "conv_id": chunk["conv_id"].take(bounds[:-1]),
                        "stretch": chunk["stretch"].take(bounds[:-1]),
                        "whole": (bounds[:-1] > 0) & (bounds[1:] < chunk.num_rows),
                        "rows": list_array(chunk["row"], bounds),
                        "initials": list_array(chunk["initial"], bounds),
                        "faults": list_array(
                            pa.array(
                                np.where(is_duplicate, DUPLICATE, faults), pa.string()
                            ),
                            bounds,
                        ),
                    }
                )

    types = {field.name: field.dataType.simpleString() for field in numbered.schema}
    segments = numbered.mapInArrow(
        split_batches,
        f"conv_id {types['conv_id']}, stretch long, whole boolean, rows array<{types['row']}>, "
        "initials array<string>, faults array<string>",
    )
    return segments.withColumn("initials", F.array_join("initials", ""))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _flag_cross_segment_duplicates(segments: DataFrame) -> DataFrame:
    """Return each segment's `initials` and `faults`, flagging duplicates across its entire conversation."""
    exploded = segments.select(
        "conv_id", "stretch", F.posexplode(F.arrays_zip("rows", "faults"))
    )
    dedup_keys = (F.sha2(F.col("col.rows")[name], 256) for name in ("role", "text"))
    first_occurrences = exploded.groupBy("conv_id", *dedup_keys).agg(
        F.min(F.struct("stretch", "pos")).alias("first")
    )
    flagged = exploded.select(
        "stretch", "pos", F.col("col.faults").alias("fault")
    ).join(
        first_occurrences.select("first.*", F.lit(True).alias("is_first")),
        ["stretch", "pos"],
        "left",
    )
    fault = (
        F.when(F.col("is_first") | (F.col("fault") == BLANK), F.col("fault"))
        .otherwise(DUPLICATE)
        .alias("fault")
    )
    faults = F.sort_array(F.collect_list(F.struct("pos", fault)))["fault"].alias(
        "faults"
    )
    return segments.select("conv_id", "stretch", "initials").join(
        flagged.groupBy("stretch").agg(faults), "stretch"
    )


def _encode_turns() -> Column:
    def encode_turn(initial: Column, fault: Column) -> Column:
        return (
            F.when(fault.isNull(), initial)
            .when(fault == TRUNCATED, F.upper(initial))
            .otherwise(REMOVED)
        )

    return F.array_join(F.zip_with(F.split("initials", ""), "faults", encode_turn), "")


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's entry and exit states in the optimal repair. The last segment's exit state is null."""
    step_type = DataType.fromDDL(
        "array<array<struct<edits: string, cost: long, state: int>>>"
    )

    @F.arrow_udf(step_type)
    def summarize(codes: pa.Array) -> pa.Array:
        planner = RepairPlanner(costs)
        return pa.array(
            [planner.summarize(segment).moves for segment in codes.to_pylist()],
            to_arrow_type(step_type),
        )

    @F.arrow_udf("array<int>")
    def find_exit_states(conversations: pa.Array) -> pa.Array:
        final, states = RepairPlanner(costs).final, []
        for summaries in conversations:
            steps = [
                Step([[Transition(**move) for move in moves] for moves in step])
                for step in summaries.as_py()
            ]
            states.append(
                [
                    move.state
                    for move in find_min_cost_paths(steps, final, [START])[START][:-1]
                ]
            )
        return pa.array(states, pa.list_(pa.int32()))

    steps = segments.select(
        "conv_id",
        F.struct("stretch", summarize(_encode_turns()).alias("step")).alias("own"),
    )
    conversations = steps.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("own")).alias("steps")
    )
    paths = conversations.select(
        "steps.stretch", find_exit_states("steps.step").alias("leave_in")
    )
    paths = paths.withColumn("entry", F.array_prepend("leave_in", START))
    return paths.select(F.inline(F.arrays_zip("stretch", "entry", "leave_in")))


def _plan_repair(costs: EditCosts) -> Column:
    """Return a segment's plan: `audit`, `cost`, and each output turn's `edit`, source `row` and new `role` if any."""
    plan_type = DataType.fromDDL(
        "audit string, cost long, turns array<struct<edit: string, row: int, role: string>>"
    )

    @F.arrow_udf(plan_type)
    def plan_segments(
        codes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        planner = RepairPlanner(costs)

        @lru_cache(_PLAN_CACHE_SIZE)
        def build_plan(segment: str, entry_state: int, exit_state: int | None) -> tuple:
            edits, cost, _ = planner.plan(segment, entry_state, exit_state)
            return edits, cost, apply_edits(segment, entry_state, edits)

        plans = map(
            build_plan,
            codes.to_pylist(),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(plans, to_arrow_type(plan_type))

    return plan_segments(_encode_turns(), "entry", "leave_in")


def _transcript() -> Column:
    return F.array_join(
        F.transform(
            "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        ),
        "\n",
    )


def _compute_streaming_digests(segments: DataFrame) -> DataFrame:
    """Compute a SHA-256 `digest` per conversation `id` by hashing its segments incrementally, in order."""

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["id"].to_pylist(), batch["lines"], strict=True)
        )
        for conv_id, group in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, lines in enumerate(
                filter(None, (lines.as_py() for _, lines in group))
            ):
                hasher.update(b"\n" * (i > 0) + lines)
            yield pa.record_batch(
                {"id": pa.array([conv_id], id_type), "digest": [hasher.hexdigest()]}
            )

    lines = segments.select(
        F.col("conv_id").alias("id"),
        "stretch",
        _transcript().cast("binary").alias("lines"),
    )
    id_type = to_arrow_type(lines.schema["id"].dataType)
    ordered = lines.repartition("id").sortWithinPartitions("id", "stretch")
    return ordered.mapInArrow(
        hash_transcripts,
        f"id {lines.schema['id'].dataType.simpleString()}, digest string",
    )
