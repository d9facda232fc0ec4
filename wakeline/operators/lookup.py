"""Key lookups that use predicate pushdown to avoid a full scan.

Join keys are not pushed down to the scan, so small key sets are inlined as filter literals, letting Parquet skip row
groups that can't match. Min/max statistics barely help, because keys are hash-partitioned across files. Pruning relies
on the column's dictionary instead, or on a Bloom filter when a row group has too many distinct keys for a dictionary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import lookup_join

# Larger key sets would match most row groups, counting false positives, so they use a join instead.
MAX_LITERALS = 500

_BLOOM_FILTER_FPP = 0.0001


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return the Parquet write options for a Bloom filter on `column`, sized adaptively per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(_BLOOM_FILTER_FPP),
        f"parquet.bloom.filter.candidates.number#{column}": "8",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def filter_by_keys(
    rows: DataFrame, column: str, keys: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Keep the `rows` whose `column` value appears in the same column of `keys`. Nulls never match."""
    distinct_keys = keys.select(column).dropna().distinct()
    key_values = [key for (key,) in distinct_keys.take(MAX_LITERALS + 1)]
    if len(key_values) > MAX_LITERALS:
        return lookup_join(
            rows, distinct_keys, [column], "left_semi", spread_by=spread_by
        ).select(rows.columns)
    return rows.filter(F.col(column).isin(key_values))
