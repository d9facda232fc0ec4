"""Sync this application's catalog with changes that other applications write to a warehouse.

A writer only updates views in the catalog it is connected to. Without a shared metastore, the application
that serves the dashboard has a separate catalog, so it has to poll for changes.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.warehouse import Warehouse
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.table import Layout


def start_catalog_sync(
    warehouse: Warehouse,
    database: str,
    poll_interval: timedelta = timedelta(seconds=5),
    extra_layouts: Sequence[Layout] = (),
) -> StreamingQuery:
    """Publish the warehouse and keep its tables, models and functions in sync until the returned query is stopped.

    Polling reads no rows and lists no data files. Only the views of changed tables are updated, each switching from
    one complete version to another. Tables and functions added later are also picked up.
    """
    # The query runs in a separate thread, so give it its own Warehouse instance.
    warehouse = Warehouse(warehouse.spark, warehouse.path)
    published_versions: dict[Layout, int] = {}
    published_functions = None

    def sync_catalog(*_) -> None:
        nonlocal published_functions
        versions = {
            layout: warehouse.table(layout).version().number
            for layout in warehouse.layouts(extra_layouts)
        }
        if (current_functions := warehouse.functions()) != published_functions:
            warehouse.publish(database, extra_layouts)
        else:
            for layout, _ in versions.items() - published_versions.items():
                warehouse.database(database).publish(warehouse.table(layout))
        published_functions = current_functions
        published_versions.update(versions)

    sync_catalog()
    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = rate_stream.writeStream.foreachBatch(sync_catalog).trigger(
        processingTime=f"{poll_interval.total_seconds()} seconds"
    )
    return writer.option(
        "checkpointLocation", create_scratch_folder(warehouse.spark, "following")
    ).start()
