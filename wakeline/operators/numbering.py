"""Assign consecutive row numbers without shuffling the rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.scratch import materialized

# `monotonically_increasing_id` stores the per-partition row index in this many low bits, and the partition id above.
_ROW_BITS = 33


@contextmanager
def numbered(
    rows: DataFrame, name: str, first: int = 0
) -> Iterator[tuple[DataFrame, int]]:
    """Add consecutive row numbers starting at `first` as column `name`, and yield the result and its row count.

    Per-partition row indices are materialized to shared storage, so the numbers are stable after executor loss. Only
    one count per partition is collected. The result is only valid inside the `with` block.
    """
    with materialized(
        rows.withColumn(name, F.monotonically_increasing_id())
    ) as with_ids:
        partition_id = F.shiftright(name, _ROW_BITS).cast("int")
        row_idx = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
        counts = dict(with_ids.groupBy(partition_id).count().collect())
        offsets = list(
            accumulate(
                (counts.get(i, 0) for i in range(max(counts, default=0))), initial=first
            )
        )
        partition_offsets = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
            "array<bigint>"
        )
        yield with_ids.withColumn(name, partition_offsets[partition_id] + row_idx), sum(
            counts.values()
        )
