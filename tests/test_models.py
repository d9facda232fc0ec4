"""Tests for SQL functions, compared with their DataFrame API equivalents, and the SQL models that call them."""

import re
from collections.abc import Iterator

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tests.builders import at, frame_of, minutes, report
from tests.compare import assert_same_rows, get_physical_plan, get_scan_metric
from wakeline.defaults import AS_OF
from wakeline.functions import clock
from wakeline.functions.codes import null_if_unavailable, status_label
from wakeline.functions.geo import Point, distance_m, has_position, point_from_columns
from wakeline.functions.routines import Routine
from wakeline.plans import dashboard, staging
from wakeline.plans.models import Model, run_models
from wakeline.plans.refresh import refresh
from wakeline.plans.warehouse import Warehouse
from wakeline.schemas import NOT_AVAILABLE
from wakeline.sources.inputs import read_raw

NOON = at("2025-02-28 12:00")
COUNTS_MODEL_SQL = """
-- key: user_id, hour
-- time: hour
-- update: incremental
-- check: reports < 4
SELECT user_id, hour, count(*) AS reports
FROM (SELECT user_id, utc_hour(produced_at) AS hour FROM latest_reports(:high_water_mark, :as_of))
GROUP BY user_id, hour
"""


@pytest.fixture(scope="module")
def stored(spark, odd_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append(read_raw(spark, odd_dir))
    refresh(warehouse, AS_OF)
    return warehouse


@pytest.fixture(scope="module")
def reader(spark, stored) -> Iterator[SparkSession]:
    with stored.published() as database:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        session.sql(f"USE {database}")
        yield session


def test_scalar_functions_match_column_expressions(reader):
    sql_to_column = {
        "status_label(navigational_status)": status_label(F.col("navigational_status")),
        "status_label(NULL)": F.lit("Not defined"),
        "has_position(latitude, longitude)": has_position(),
        "distance_m(latitude, longitude, -41, -151.1)": distance_m(
            point_from_columns(), Point(F.lit(-41.0), F.lit(-151.1))
        ),
        "distance_m(latitude, longitude, NULL, 0)": F.lit(None).cast("double"),
        "seconds_between(produced_at, consumed_at)": clock.seconds_between(
            "produced_at", "consumed_at"
        ),
        "utc_hour(produced_at)": clock.floor_to("produced_at", clock.HOUR),
        "utc_day(produced_at)": clock.utc_day("produced_at"),
    } | {f"known_{name}({name})": null_if_unavailable(name) for name in NOT_AVAILABLE}
    reports_df = reader.table("position_reports")
    aliases = [f"value_{i}" for i in range(len(sql_to_column))]
    actual = reports_df.selectExpr(*sql_to_column).toDF(*aliases)
    assert "Python" not in get_physical_plan(actual)
    assert_same_rows(actual, reports_df.select(*sql_to_column.values()).toDF(*aliases))


def test_table_functions_match_dataframe_transformations(reader, stored):
    assert_same_rows(
        reader.sql("SELECT * FROM latest_reports()"),
        staging.get_latest_versions(stored.raw.read()),
    )
    chart = dashboard.status_chart(stored.last_position.read(), AS_OF).drop("slice_no")
    assert_same_rows(reader.sql("SELECT * FROM status_chart(?)", [AS_OF]), chart)

    since = at("2025-02-28 22:10")
    until = at("2025-02-28 23:20")
    next_at = F.lead("produced_at").over(
        Window.partitionBy("user_id").orderBy("produced_at")
    )
    steps = staging.fixes(stored.raw.read()).select(
        "user_id",
        "produced_at",
        F.when(
            clock.is_within_interval("produced_at", next_at, clock.HOUR), next_at
        ).alias("next_at"),
    )
    expected = steps.filter(
        (F.col("produced_at") >= since) & (F.col("produced_at") < until)
    )
    assert_same_rows(
        reader.sql(
            "SELECT user_id, produced_at, next_at FROM fix_steps(?, ?)", [since, until]
        ),
        expected,
    )

    user_id = expected.first().user_id
    track = reader.sql(
        "SELECT produced_at FROM vessel_track(?, ?, ?)", [user_id, since, until]
    )
    assert get_scan_metric(track, "numFiles") == 1
    assert_same_rows(
        track, expected.filter(F.col("user_id") == user_id).select("produced_at")
    )


def test_chained_models_resume_from_high_water_mark_and_preserve_table_on_failed_check(
    spark, tmp_path
):
    session = spark.newSession()
    (tmp_path / "counts.sql").write_text(COUNTS_MODEL_SQL)
    counts_model = Model.load(str(tmp_path / "counts.sql"))
    totals_model = Model.of(
        "totals",
        "-- key: user_id\nSELECT user_id, sum(reports) AS reports FROM counts GROUP BY user_id",
    )

    def append_and_run(
        *minute_offsets: int, models=(counts_model, totals_model), full: bool = False
    ) -> list[int]:
        warehouse = Warehouse(session, tmp_path / "warehouse")
        warehouse.raw.append(
            frame_of(
                session,
                [report("1", NOON + minutes(offset)) for offset in minute_offsets],
            )
        )
        return [
            row.reports
            for row in run_models(warehouse, models, AS_OF, full=full)[-1]
            .read()
            .collect()
        ]

    assert append_and_run(0, 1, 61) == [3]
    # The report at minute 2 arrives late, after the high-water mark has passed its hour.
    assert append_and_run(2, 62, 130) == [5]
    with pytest.raises(PySparkException, match="fails the check: reports < 4"):
        append_and_run(131, 132, 133)
    assert (
        Warehouse(session, tmp_path / "warehouse")
        .sql("SELECT sum(reports) FROM counts")
        .first()[0]
        == 5
    )

    extra_column_model = Model.of(
        "counts",
        COUNTS_MODEL_SQL.replace("< 4", "< 9").replace(
            "AS reports", "AS reports, 1 AS extra"
        ),
    )
    with pytest.raises(ValueError, match="full run"):
        append_and_run(models=[extra_column_model])
    assert append_and_run(models=[extra_column_model, totals_model], full=True) == [9]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("-- key: a\nSELECT id % 2 AS a, id FROM range(3)", "repeats a key"),
        (
            "-- key: a\n-- update: incremental\nSELECT nullif(id, 1) AS a FROM range(3)",
            "has no a",
        ),
        (
            "-- key: id\n-- time: at\nSELECT id, timestamp_seconds(nullif(id, 1)) AS at FROM range(3)",
            "has no at",
        ),
    ],
)
def test_run_fails_on_duplicate_key_null_key_or_null_timestamp(warehouse, text, fault):
    with pytest.raises(PySparkException, match=fault):
        run_models(warehouse, [Model.of("faulty", text)], AS_OF)
    assert not warehouse.table(warehouse.declared("faulty")).exists()


def test_checks_apply_only_to_query_output(warehouse):
    model_sql = """-- key: a\n-- check: a != 1
    SELECT every.id AS a FROM range(3) every JOIN range(0, 3, 2) even ON every.id = even.id"""
    [table] = run_models(warehouse, [Model.of("even", model_sql)], AS_OF)
    assert sorted(row.a for row in table.read().collect()) == [0, 2]


def test_user_defined_functions_persist_across_jobs_and_are_published_to_catalog(
    spark, warehouse
):
    def make_km_per_hour_routine(factor: float) -> Routine:
        return Routine.of(
            "km_per_hour",
            f"-- Converts knots.\n-- takes: kn FLOAT\n-- returns: DOUBLE\nkn * {factor}D",
        )

    warehouse.raw.append(frame_of(spark, [report("1", NOON, sog=10.0)]))
    warehouse.define(make_km_per_hour_routine(2))
    speeds_routine = Routine.of(
        "speeds",
        "-- returns: TABLE\nSELECT km_per_hour(sog) AS speed FROM latest_reports()",
    )
    with warehouse.published() as database:
        session = spark.newSession()
        session.sql(f"USE {database}")
        assert session.sql("SELECT km_per_hour(3)").first()[0] == 6
        Warehouse(spark, warehouse.path).define(speeds_routine)
        assert session.sql("SELECT * FROM speeds()").first().speed == 20
        Warehouse(spark, warehouse.path).define(make_km_per_hour_routine(1.852))
        session = spark.newSession()
        session.sql(f"USE {database}")
        assert session.sql("SELECT * FROM speeds()").first().speed == pytest.approx(
            18.52
        )

    warehouse.define(make_km_per_hour_routine(1.852))
    with pytest.raises(PySparkException, match="no_such_column"):
        warehouse.define(Routine.of("broken", "-- returns: INT\nno_such_column"))
    with pytest.raises(PySparkException, match="km_per_hour"):
        warehouse.define(Routine.of("km_per_hour", "-- returns: DOUBLE\n1D"))
    for name in ("abs", "status_label", "latest_reports"):
        with pytest.raises(ValueError, match="built-in"):
            warehouse.define(Routine.of(name, "-- returns: INT\n1"))
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.path)
    assert len(reopened_warehouse.functions()) == 3 and reopened_warehouse.sql(
        "SELECT * FROM speeds()"
    ).first().speed == pytest.approx(18.52)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("no_key", "SELECT 1 AS a"),
        ("vessel_activity", "-- key: a\nSELECT 1 AS a"),
        ("../up", "-- key: a\nSELECT 1 AS a"),
        ("how", "-- key: a\n-- update: sometimes\nSELECT 1 AS a"),
        (
            "dated",
            "-- key: a\n-- time: b\n-- update: history\nSELECT 1 AS a, now() AS b",
        ),
        (
            "moving",
            "-- key: a\n-- time: b\n-- update: incremental\nSELECT 1 AS a, now() AS b",
        ),
    ],
)
def test_invalid_model_definitions_are_rejected(name, text):
    with pytest.raises(ValueError):
        Model.of(name, text)
