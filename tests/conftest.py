import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables
from wakeline.plans.warehouse import Warehouse
from wakeline.session import get_session
from wakeline.sources.scratch import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes input tables (`name=rows`) to a new directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tables, odd_rows) -> str:
    return tables(**odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tables) -> str:
    return tables()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
