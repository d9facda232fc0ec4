"""Joins between a large, possibly skewed table and a smaller one."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import HOUR, slot_no
from wakeline.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Target number of rows in each of a key's salt buckets.
ROWS_PER_SALT = 500_000

# Maximum number of salted keys, which bounds the size of their broadcast. AQE splits any remaining skewed keys.
HOT_KEYS = 10_000

# Maximum size, in 64-bit words, of the Bloom filter that is broadcast when there are too many keys to broadcast.
SIEVE_WORDS = 1 << 19


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column.

    A join adds this filter only to its own branch of the plan. Applying it before the plan forks keeps the
    branches identical, so that Spark can reuse their common shuffles.
    """
    return rows.filter(reduce(and_, (F.col(key).isNotNull() for key in keys)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` fits the broadcast limit, using JSON size as a proxy for memory with any column types."""
    size_bytes = rows.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
    ).collect()[0][0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join to `lookup` (inner, left, semi or anti), using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if how == "left_semi" and rows.select(*on).dtypes == lookup.select(*on).dtypes:
        rows = bloom_prefilter(rows, lookup, on)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter `rows`, without shuffling them, by a Bloom filter of the keys in `lookup`. False positives may remain.

    The join keys are hashed, so they must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    word_idx = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int")
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        lookup.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join that salts hot keys in `rows` and replicates their `lookup` rows for each salt.

    Hot keys are detected on a sample; `lookup` rows for other keys are not replicated. Both the sample and the salt
    are derived from hashes of the `spread_by` columns, so partitioning is deterministic across task retries.
    """
    sample_modulus = max(1, ROWS_PER_SALT // 1000)
    sample = drop_null_keys(rows, on).filter(
        F.pmod(F.xxhash64(*on, *spread_by), F.lit(sample_modulus)) == 0
    )
    salt_counts = sample.groupBy(*on).agg(
        F.ceil(F.count("*") * sample_modulus / ROWS_PER_SALT)
        .cast("int")
        .alias("_salts")
    )
    hot_keys = materialize(
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, list(on), how)

    rows, lookup = (
        side.join(F.broadcast(hot_keys), list(on), "left") for side in (rows, lookup)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts)).drop(
        "_salts"
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def explode_time_slots(
    intervals: DataFrame, first: str, last: str, width: timedelta = HOUR
) -> DataFrame:
    """Explode each non-empty interval into one row per time slot (`slot`) that it overlaps.

    Joining on `slot` then turns a point-in-interval range join into an equi-join.
    """
    slots = F.sequence(slot_no(first, width), slot_no(last, width))
    return intervals.filter(F.col(first) <= F.col(last)).withColumn(
        "slot", F.explode(slots)
    )
