"""Lookback state for jobs that compare each micro-batch with recent rows."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import is_within_interval
from wakeline.operators.periods import filter_by_period, get_max_timestamp
from wakeline.sources.scratch import cached
from wakeline.sources.streams import start_batches
from wakeline.sources.table import Marks, Table


def start_stream_with_lookback(
    raw: DataFrame,
    write_batch: Callable[[DataFrame, Marks], None],
    output_tables: Sequence[Table],
    *,
    recent: Table,
    max_delay: timedelta,
    reach: timedelta,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch combined with the earlier rows in its lookback window.

    `raw` must arrive in `consumed_at` order; rows consumed more than `max_delay` after they were produced
    are dropped. `write_batch` receives deduplicated rows with the columns of `recent`, plus an `is_new` flag for
    rows not seen before. A row stays in state until no future row can have an event time within `reach` of it.
    The cutoff is derived from `consumed_at`, so producer clock skew can't evict state early.
    """
    columns = recent.layout.columns

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        if recent.has_reached(marks):
            return
        state_df = recent.read().withColumn("is_new", F.lit(False))
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            state_df, allowMissingColumns=True
        )
        deduplicated_df = combined_df.groupBy(*columns).agg(
            F.min("is_new").alias("is_new"), F.max("consumed_at").alias("consumed_at")
        )
        with cached(deduplicated_df) as cached_df:
            if max_consumed_at := get_max_timestamp(cached_df, "consumed_at"):
                write_batch(cached_df.drop("consumed_at"), marks)
                # Update the state last so that a retried batch starts from the same rows.
                recent.replace(
                    filter_by_period(
                        cached_df,
                        "produced_at",
                        since=max_consumed_at - max_delay - reach,
                    ),
                    marks,
                )

    on_time_df = raw.filter(is_within_interval("produced_at", "consumed_at", max_delay))
    return start_batches(
        on_time_df, process_batch, [*output_tables, recent], checkpoint, every
    )
