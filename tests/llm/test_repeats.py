"""Test that row replication and salting number duplicate rows consecutively and avoid task skew."""

from collections import Counter

from pyspark.sql import functions as F

from tests.builders import frame_of
from wakeline.llm.repeats import BLOCK_ROWS, replicate_rows, salt_duplicate_rows


def test_replicated_rows_are_numbered_consecutively_and_spread_across_partitions(spark):
    counts = [0, 1, BLOCK_ROWS, BLOCK_ROWS + 1, 100 * BLOCK_ROWS + 7]
    df = spark.range(1).select(F.posexplode(F.lit(counts)).alias("draw", "count"))
    replicated_rows = (
        replicate_rows(df, "copy", max(counts))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.draw, row.copy) for row in replicated_rows) == [
        (draw, copy)
        for draw, count in enumerate(counts)
        for copy in range(1, count + 1)
    ]
    assert (
        max(Counter(row.task for row in replicated_rows).values())
        < len(replicated_rows) / 2
    )


def test_salts_only_rows_with_skewed_ids(spark):
    group_sizes = {
        (None, "ka"): 900,
        (None, "ki"): 2,
        (1, None): 4,
        (2, "ka"): 3,
        (3, "ka"): 1,
    }
    rows = [
        {"id": row_id, "text": text} for row_id, text in Counter(group_sizes).elements()
    ]
    rows = frame_of(spark, rows, "id bigint, text string").withColumn(
        "draw", F.xxhash64("id", "text")
    )
    salted_rows = salt_duplicate_rows(rows, tolerated=3).collect()
    for key, count in group_sizes.items():
        group_rows = [row for row in salted_rows if (row.id, row.text) == key]
        is_skewed = key[0] in (None, 1)
        assert sorted(row.repeat for row in group_rows) == (
            list(range(1, count + 1)) if is_skewed else [1] * count
        )
        assert len({row.draw for row in group_rows}) == (count if is_skewed else 1)
