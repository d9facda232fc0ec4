"""User-defined SQL models: tables defined by a SQL file over the warehouse's tables and functions.

The table is named after the file. Comment lines of the form `-- <setting>: <value>` configure how it is materialized:

    key      the unique key columns; required. A run fails on duplicate keys
    time     a non-null timestamp column used to partition the table by day
    update   `replace`, the default; `incremental`, which upserts the result by its key, which must not be null;
             `daily`, which recomputes the days that have changed in its upstream tables; see `changed_days`; or
             `history`, which keeps every version of each key with `valid_from` and `valid_to`; see `snapshots`
    follows  for `daily`: the day-partitioned upstream tables, which are filtered to the relevant days for the statement
    overlap  for `daily`: how many preceding and following days a day's rows depend on; 0 by default
    check    a condition that every row must meet, or the run fails and the table is left unchanged; may be repeated

The statement may use `:as_of`, the time of the run, and `:high_water_mark`, the maximum time in an incremental table.
On a first run or full refresh, the high-water mark is the minimum timestamp. See `wakeline/models` for examples.
"""

import re
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from importlib.resources import files
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.plans.changed_days import ChangedDays
from wakeline.plans.snapshots import history_layout, is_history_table, record_snapshot
from wakeline.plans.warehouse import MAIN_TABLES, RAW, Warehouse
from wakeline.session import clone_session
from wakeline.sources.table import Layout, Table

UPDATE_STRATEGIES = REPLACE, INCREMENTAL, DAILY, HISTORY = (
    "replace",
    "incremental",
    "daily",
    "history",
)

_SETTING_PATTERN = re.compile(
    r"^--\s*(key|time|update|follows|overlap|check):\s*(.*?)\s*$", re.MULTILINE
)
_MIN_TIMESTAMP = datetime(1, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Model:
    """A SQL statement and the settings for materializing it as a table."""

    name: str
    statement: str
    key: tuple[str, ...]
    time: str | None = None
    update: str = REPLACE
    checks: tuple[str, ...] = ()
    follows: tuple[str, ...] = ()
    overlap: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name) or self.name in {
            layout.name for layout in MAIN_TABLES
        }:
            raise ValueError(f"{self.name!r} can't be the name of a model")
        if not self.key:
            raise ValueError(f"{self.name} needs a line `-- key: <columns>`")
        if self.update not in UPDATE_STRATEGIES:
            raise ValueError(f"{self.name} has the unknown update {self.update!r}")
        if self.update == HISTORY and self.time:
            raise ValueError(
                f"{self.name} can't have a time, since a history is split by valid_to"
            )
        if self.update == DAILY and not (
            self.time and self.follows and self.overlap >= 0
        ):
            raise ValueError(
                f"{self.name} needs a time, the tables that it follows, and an overlap of at least 0"
            )
        if self.update != DAILY and (self.follows or self.overlap):
            raise ValueError(
                f"{self.name} can follow other tables only with `-- update: daily`"
            )
        if (
            self.update in (INCREMENTAL, DAILY)
            and self.time
            and self.time not in self.key
        ):
            raise ValueError(
                f"The key of {self.name} must include its time, or a row could move to another day"
            )

    @classmethod
    def of(cls, name: str, sql: str) -> "Model":
        """Parse a model from the contents of a SQL file."""
        matches = _SETTING_PATTERN.findall(sql)
        settings = dict(matches)
        checks = tuple(value for setting, value in matches if setting == "check")
        key, follows = (
            tuple(re.findall(r"\w+", settings.get(setting, "")))
            for setting in ("key", "follows")
        )
        update = settings.get("update", REPLACE)
        overlap = int(settings.get("overlap", 0))
        return cls(
            name, sql, key, settings.get("time"), update, checks, follows, overlap
        )

    @classmethod
    def load(cls, path: str) -> "Model":
        """Load a model from a `.sql` file on the machine submitting the job, or a bundled example by name."""
        source = (
            Path(path)
            if path.endswith(".sql")
            else files("wakeline") / "models" / f"{path}.sql"
        )
        return cls.of(Path(path).stem, source.read_text(encoding="utf-8"))

    def rows(
        self, spark: SparkSession, as_of: datetime, watermark: datetime | None = None
    ) -> DataFrame:
        """Return the statement's result, resolved against the session's current views."""
        return spark.sql(
            self.statement,
            args={"as_of": as_of, "high_water_mark": watermark or _MIN_TIMESTAMP},
        )


def load_models(paths: Sequence[str]) -> list[Model]:
    """Load models from SQL files, directories of SQL files, or bundled examples by name."""
    file_groups = (
        sorted(Path(path).glob("*.sql")) if Path(path).is_dir() else [path]
        for path in paths
    )
    return [Model.load(str(file)) for group in file_groups for file in group]


def run_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    as_of: datetime,
    *,
    raw: DataFrame | None = None,
    others: Sequence[Layout] = (),
    full: bool = False,
) -> list[Table]:
    """Run the models in dependency order and return their tables in input order.

    A model can read the main tables, `others` and other models. Nothing is written unless all statements resolve.

    `full` also rebuilds incremental and daily tables, which is required after their statements change. It preserves
    past versions in history tables, since those can't be recomputed. Pass `raw` if the raw history is stored outside
    the warehouse; in that case no model can list it in `follows`.
    """
    ordered = (
        _sort_by_dependencies(warehouse, models, others) if len(models) > 1 else models
    )
    warehouse.register_views(raw, others)
    tables = {}
    for model in ordered:
        stored_layouts = [
            layout
            for layout in warehouse.layouts(others)
            if raw is None or layout is not RAW
        ]
        sources = [
            warehouse.table(layout)
            for layout in _get_upstream_layouts(model, stored_layouts)
        ]
        tables[model.name] = _run_model(warehouse, model, sources, as_of, full)
        tables[model.name].read_partitioned().createOrReplaceTempView(model.name)
    return [tables[model.name] for model in models]


def _sort_by_dependencies(
    warehouse: Warehouse, models: Sequence[Model], others: Sequence[Layout]
) -> list[Model]:
    """Sort the models topologically, using Spark's analyzer to discover their dependencies.

    Each statement is resolved in a separate session where only the models sorted so far are registered.
    """
    pending = {model.name: model for model in models}
    ordered = []
    if len(pending) < len(models):
        raise ValueError("Two models have the same name")
    sandbox = Warehouse(clone_session(warehouse.spark), warehouse.path)
    sandbox.register_views(others=others)
    for name in pending:
        sandbox.spark.catalog.dropTempView(name)

    def visit(model: Model, dependents: tuple[str, ...]) -> None:
        while model.name in pending:
            try:
                df = model.rows(sandbox.spark, _MIN_TIMESTAMP)
            except AnalysisException as error:
                missing = (
                    (error.getMessageParameters() or {})
                    .get("relationName", "")
                    .strip("`")
                    .lower()
                )
                if missing == model.name and (old_layout := sandbox.declared(missing)):
                    _register_empty_view(sandbox.spark, old_layout)
                elif missing in (*dependents, model.name):
                    raise ValueError(
                        f"Models read each other: {', '.join((*dependents, model.name, missing))}"
                    ) from None
                elif missing in pending:
                    visit(pending[missing], (*dependents, model.name))
                else:
                    raise
            else:
                _register_empty_view(sandbox.spark, _infer_layout(model, df))
                ordered.append(pending.pop(model.name))

    for model in models:
        visit(model, ())
    return ordered


def _register_empty_view(spark: SparkSession, layout: Layout) -> None:
    schema = layout.schema + (", yyyymm int, day date" if layout.time else "")
    spark.createDataFrame([], schema).createOrReplaceTempView(layout.name)


def _get_upstream_layouts(
    model: Model, stored_layouts: Sequence[Layout]
) -> list[Layout]:
    partitioned = {
        layout.name: layout
        for layout in stored_layouts
        if layout.time and layout.name != model.name
    }
    if unknown := set(model.follows) - set(partitioned):
        raise ValueError(
            f"{model.name} can follow only other stored tables that have a time, unlike {sorted(unknown)}"
        )
    return [partitioned[name] for name in dict.fromkeys(model.follows)]


def _run_model(
    warehouse: Warehouse,
    model: Model,
    sources: Sequence[Table],
    as_of: datetime,
    full: bool,
) -> Table:
    old_layout = warehouse.declared(model.name)
    if not old_layout and warehouse.holds(model.name):
        raise ValueError(f"The warehouse already uses the name {model.name}")
    incremental_table = (
        warehouse.table(old_layout)
        if model.update in (INCREMENTAL, DAILY) and old_layout and not full
        else None
    )
    watermark = (
        incremental_table.high_water_mark()
        if incremental_table and model.update == INCREMENTAL and old_layout.time
        else None
    )
    changed_days = (
        ChangedDays(incremental_table, sources, model.overlap)
        if model.update == DAILY
        else None
    )
    with changed_days.shown(warehouse.spark) if changed_days else nullcontext():
        df = model.rows(warehouse.spark, as_of, watermark)

    layout = _infer_layout(model, df)
    if old_layout and layout != old_layout and warehouse.table(old_layout).exists():
        if model.update == HISTORY or is_history_table(warehouse.table(old_layout)):
            raise ValueError(
                f"{model.name} no longer fits its table, and a history isn't rebuilt; give it a new name"
            )
        if incremental_table:
            raise ValueError(
                f"The columns of {model.name} have changed; it needs a full run"
            )

    if not old_layout:
        warehouse.declare(layout)
    table = warehouse.table(layout)
    if changed_days:
        overlap_check = {
            "lies further from the days that it was made from than the overlap": changed_days.is_due(
                model.time
            )
        }
        changed_days.store(
            table,
            _with_checks(
                model, changed_days.without_margins(df, model.time), overlap_check
            ),
        )
    elif model.update == HISTORY:
        record_snapshot(table, _with_checks(model, df), as_of)
    else:
        (table.upsert if incremental_table else table.replace)(_with_checks(model, df))
    warehouse.declare(layout)
    table.tidy()
    return table


def _infer_layout(model: Model, df: DataFrame) -> Layout:
    if missing := {*model.key, model.time} - {None, *df.columns}:
        raise ValueError(f"{model.name} lacks the columns {sorted(missing)}")
    schema = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema
    )
    if model.update == HISTORY:
        layout = history_layout(model.name, schema, model.key)
    else:
        layout = Layout(model.name, schema, model.key, model.time)
    reserved_columns = {
        *layout.columns[len(df.columns) :],
        "write",
        *(("yyyymm", "day") if layout.time else ()),
    }
    if conflicts := reserved_columns.intersection(df.columns):
        raise ValueError(
            f"{model.name} can't have the columns {sorted(conflicts)}, which its table adds"
        )
    return layout


def _with_checks(
    model: Model, df: DataFrame, extra_checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add data quality assertions that run on write. A statement that groups by its key needs no extra shuffle."""
    values = (F.first(name).alias(name) for name in df.columns if name not in model.key)
    grouped = df.groupBy(*model.key).agg(F.count("*").alias("_rows_with_key"), *values)
    required = filter(
        None, (model.time, *(model.key if model.update == INCREMENTAL else ()))
    )
    checks = {
        "repeats a key": F.col("_rows_with_key") == 1,
        **{f"has no {name}": F.col(name).isNotNull() for name in required},
        **{f"fails the check: {check}": F.expr(check) for check in model.checks},
        **(extra_checks or {}),
    }
    for message, check in checks.items():
        # Referencing the count prevents predicate pushdown, which would check rows that the statement later drops.
        condition = check & (F.col("_rows_with_key") > 0)
        grouped = grouped.filter(
            F.assert_true(condition, f"A row of {model.name} {message}").isNull()
        )
    return grouped.select(df.columns)
