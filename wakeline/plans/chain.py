"""The end-to-end pipeline, from feed messages to the data marts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wakeline.functions.geo import Box
from wakeline.ingest.feed import HOME_AREA, start_relay
from wakeline.ingest.topic import start_ingest
from wakeline.plans.refresh import refresh
from wakeline.plans.warehouse import Warehouse
from wakeline.sources.streams import topic_stream, await_queries


def run_pipeline(
    feed: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    areas: Sequence[Box] = (HOME_AREA,),
) -> None:
    """Relay the available `feed` messages, ingest them with timestamp `as_of`, and rebuild the derived tables.

    Relay and ingest resume from their checkpoints and the rebuild starts from the raw table, so the result is
    the same wherever a previous run stopped. Use this for an initial load or a replay; a live deployment keeps
    both streams running and calls `refresh`.
    """
    await_queries(
        *start_relay(
            feed,
            warehouse.topic,
            warehouse.feed_quarantine,
            warehouse.checkpoint("relay"),
            areas,
        )
    )
    records = topic_stream(warehouse.spark, warehouse.topic, consumed_at=as_of)
    await_queries(
        start_ingest(
            records,
            warehouse.raw,
            warehouse.topic_quarantine,
            warehouse.checkpoint("ingest"),
        )
    )
    refresh(warehouse, as_of, full=True)
