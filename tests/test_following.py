"""Test that catalog sync exposes another application's writes without a shared metastore."""

import subprocess
import sys
import time
from datetime import timedelta
from pathlib import Path

from tests.builders import at, frame_of, report
from wakeline.plans.following import start_catalog_sync

WRITER_SCRIPT = """
import sys

from tests.builders import at, frame_of, report
from wakeline.defaults import AS_OF
from wakeline.functions.routines import Routine
from wakeline.plans.models import Model, run_models
from wakeline.plans.warehouse import Warehouse
from wakeline.session import get_session

warehouse = Warehouse(get_session("local[2]", {"spark.sql.shuffle.partitions": "2"}), sys.argv[1])
warehouse.define(Routine.of("twice", "-- takes: n BIGINT\\n-- returns: BIGINT\\n2 * n"))
rows = [report("2", at("2025-02-27 12:00")), report("3", at("2025-02-28 12:00"))]
warehouse.raw.append(frame_of(warehouse.spark, rows))
run_models(warehouse, [Model.of("total", "-- key: n\\nSELECT count(*) AS n FROM position_reports")], AS_OF)
"""


def test_open_session_sees_rows_models_and_functions_from_another_application(
    spark, warehouse
):
    warehouse.raw.append(frame_of(spark, [report("1", at("2025-02-28 12:00"))]))
    sync_query = start_catalog_sync(warehouse, "followed", timedelta(seconds=0.5))
    reader_session = spark.newSession()
    try:
        reader_session.sql("USE followed")
        assert (
            reader_session.sql("SELECT count(*) FROM position_reports").first()[0] == 1
        )
        command = [sys.executable, "-c", WRITER_SCRIPT, warehouse.path]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)

        # Wait for two micro-batches, since the one in progress may have started before the last write.
        target_batch_id = sync_query.lastProgress.batchId + 2
        while sync_query.isActive and sync_query.lastProgress.batchId < target_batch_id:
            time.sleep(0.1)
        assert sync_query.exception() is None
        assert (
            reader_session.sql("SELECT count(*) FROM position_reports").first()[0] == 3
        )
        assert reader_session.sql("SELECT twice(n) FROM total").first()[0] == 6
    finally:
        sync_query.stop()
        spark.sql("DROP DATABASE followed CASCADE")
