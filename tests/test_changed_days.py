"""Tests for incremental daily models and model dependency ordering."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.builders import at, frame_of, minutes, report
from tests.compare import assert_same_rows
from wakeline.defaults import AS_OF
from wakeline.plans.changed_days import ChangedDays
from wakeline.plans.models import Model, load_models, run_models
from wakeline.plans.warehouse import Warehouse

MIDNIGHT = at("2025-02-10 00:00")
DAILY_MODEL_HEADER = "-- key: hour\n-- time: hour\n-- update: daily\n-- follows: {}\n"
HOURLY_COUNTS_SQL = (
    DAILY_MODEL_HEADER.format("position_reports")
    + """-- check: reports < 3
SELECT hour, count(*) AS reports FROM (SELECT utc_hour(produced_at) AS hour FROM latest_reports()) GROUP BY hour"""
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark.newSession(), tmp_path / "warehouse")


def make_report_at(day: int, minute: int, **overrides) -> dict:
    return report("1", MIDNIGHT + timedelta(days=day) + minutes(minute), **overrides)


def add(warehouse: Warehouse, *rows: dict) -> None:
    warehouse.raw.append(frame_of(warehouse.spark, list(rows)))


def test_late_rows_corrections_and_expiry_rewrite_only_affected_partitions_and_match_full_refresh(
    warehouse,
):
    model = Model.load("area_traffic")

    def run_and_get_rewritten_days() -> list[int]:
        reopened = Warehouse(warehouse.spark, warehouse.path)
        previous_version = (
            reopened.declared(model.name)
            and reopened.table(reopened.declared(model.name)).version().number
        )
        [table] = run_models(reopened, [model], AS_OF)
        assert_same_rows(
            table.read(),
            model.rows(reopened.spark, AS_OF)
            .toArrow()
            .cast(table.read().toArrow().schema),
        )
        return [
            (day - MIDNIGHT.date()).days
            for day in table.days_changed_since(previous_version)
        ]

    # Each pair of reports straddles midnight.
    add(
        warehouse,
        *(
            make_report_at(day, minute, latitude=41.5 + minute / 100)
            for day in range(1, 9)
            for minute in (-10, 10)
        ),
    )
    assert run_and_get_rewritten_days() == list(range(9))
    assert run_and_get_rewritten_days() == []
    add(warehouse, make_report_at(4, 5, latitude=41.9))
    assert run_and_get_rewritten_days() == [3, 4, 5]
    add(warehouse, make_report_at(7, 10, latitude=43.0, consumed_at=AS_OF))
    warehouse.raw.drop([MIDNIGHT.date()])
    assert run_and_get_rewritten_days() == [0, 1, 6, 7, 8]


def test_reads_only_changed_partitions(warehouse):
    add(warehouse, *(make_report_at(day, 0) for day in range(9)))
    [table] = run_models(warehouse, [Model.of("hours", HOURLY_COUNTS_SQL)], AS_OF)
    add(warehouse, make_report_at(4, 1))
    warehouse.register_views()
    with ChangedDays(table, [warehouse.raw]).shown(warehouse.spark):
        input_files = warehouse.spark.sql("SELECT * FROM latest_reports()").inputFiles()
    assert {path.split("/")[-2] for path in input_files} == {"day=2025-02-14"}
    assert warehouse.spark.sql("SELECT * FROM latest_reports()").count() == 10


def test_changes_propagate_downstream_and_survive_failed_run(warehouse):
    doubled_model = Model.of(
        "doubled",
        DAILY_MODEL_HEADER.format("hours")
        + "SELECT hour, 2 * reports AS reports FROM hours",
    )

    def run(sql: str, full: bool = False) -> list[int]:
        table, _ = run_models(
            warehouse, [doubled_model, Model.of("hours", sql)], AS_OF, full=full
        )
        return [row.reports for row in table.read().orderBy("hour").collect()]

    add(warehouse, make_report_at(0, 0), make_report_at(1, 0))
    assert run(HOURLY_COUNTS_SQL) == [2, 2]
    add(warehouse, make_report_at(0, 1), make_report_at(0, 2))
    with pytest.raises(PySparkException, match="reports < 3"):
        run(HOURLY_COUNTS_SQL)
    lenient_sql = HOURLY_COUNTS_SQL.replace("< 3", "< 9")
    assert run(lenient_sql) == [6, 2]
    assert run(lenient_sql.replace("count(*)", "count(*) + 1"), full=True) == [8, 4]


def test_row_shifted_beyond_overlap_fails_run(warehouse):
    add(warehouse, make_report_at(0, 0))
    sql = (
        DAILY_MODEL_HEADER.format("position_reports")
        + "SELECT produced_at + INTERVAL 1 DAY AS hour FROM position_reports"
    )
    with pytest.raises(PySparkException, match="than the overlap"):
        run_models(warehouse, [Model.of("moved", sql)], AS_OF)
    assert (
        run_models(warehouse, [Model.of("moved", f"-- overlap: 1\n{sql}")], AS_OF)[0]
        .read()
        .count()
        == 1
    )


def test_follows_requires_stored_tables_partitioned_by_day(warehouse):
    with pytest.raises(ValueError, match="vessel_last_position"):
        run_models(
            warehouse,
            [
                Model.of(
                    "hours",
                    HOURLY_COUNTS_SQL.replace(
                        ": position_reports", ": vessel_last_position"
                    ),
                )
            ],
            AS_OF,
        )
    with pytest.raises(ValueError, match="position_reports"):
        run_models(
            warehouse,
            [Model.of("hours", HOURLY_COUNTS_SQL)],
            AS_OF,
            raw=frame_of(warehouse.spark, [make_report_at(0, 0)]),
        )
    for setting in ("-- time", "-- update", "-- follows"):
        with pytest.raises(ValueError):
            Model.of("hours", HOURLY_COUNTS_SQL.replace(setting, "-- no"))


def test_models_in_directory_run_in_dependency_order(warehouse, tmp_path):
    statements = {
        "a": "SELECT (SELECT max(n) FROM B) + n AS n FROM c",
        "b": "SELECT 10 * n AS n FROM c",
        # A model's name used for a CTE or inside a string literal is not a dependency.
        "c": "WITH a AS (SELECT count(*) AS n FROM position_reports) SELECT n FROM a WHERE 'FROM b' != ''",
    }
    for name, statement in statements.items():
        (tmp_path / f"{name}.sql").write_text(f"-- key: n\n{statement}")
    for count in (1, 2):
        add(warehouse, make_report_at(0, count))
        tables = run_models(warehouse, load_models([str(tmp_path)]), AS_OF)
        assert [table.read().first().n for table in tables] == [
            11 * count,
            10 * count,
            count,
        ]

    counter_model = Model.of("c", "-- key: n\nSELECT n + 1 AS n FROM c")
    model_b = Model.load(str(tmp_path / "b.sql"))
    assert [
        table.read().first().n
        for table in run_models(warehouse, [model_b, counter_model], AS_OF)
    ] == [30, 3]


@pytest.mark.parametrize(
    ("source", "error"), [("b", ValueError), ("nowhere", AnalysisException)]
)
def test_writes_nothing_on_circular_dependency_or_unknown_table(
    warehouse, source, error
):
    statements = {
        "a": "SELECT 1 AS n",
        "b": "SELECT n FROM c",
        "c": f"SELECT n FROM {source}",
    }
    with pytest.raises(error, match="b, c, b|nowhere"):
        run_models(
            warehouse,
            [Model.of(name, f"-- key: n\n{sql}") for name, sql in statements.items()],
            AS_OF,
        )
    assert not warehouse.holds("a")
