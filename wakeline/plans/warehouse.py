"""The warehouse: all tables of one deployment, stored under a single root directory."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import utc_day, yyyymm
from wakeline.functions.routines import Routine, define_functions
from wakeline.schemas import COLUMN_METADATA, RAW_SCHEMA, REPORT_KEY
from wakeline.session import clone_session
from wakeline.sources.bucketed import BucketedTable
from wakeline.sources.catalog import Database
from wakeline.sources.files import Folder
from wakeline.sources.scratch import create_scratch_folder
from wakeline.sources.table import Layout, Table
from wakeline.sources.topics import NumberedTopic

RAW = Layout(
    "position_reports",
    RAW_SCHEMA,
    REPORT_KEY,
    "produced_at",
    clustered=True,
    descriptions=tuple(
        (name, metadata.description) for name, metadata in COLUMN_METADATA.items()
    ),
)

# If the warehouse's topic assigns offsets, the raw table also stores each row's source partition and offset.
TRACED_RAW = replace(
    RAW, schema=f"{RAW_SCHEMA}, topic_partition int, record_offset bigint"
)
STAGING = Layout(
    "stg_position_reports",
    "produced_at timestamp, consumed_at timestamp, lag_ms bigint, user_id string, longitude double, latitude double, "
    "position_accuracy boolean, raim boolean, utc_second smallint, message_id smallint, navigational_status smallint, "
    "special_manoeuvre_indicator smallint, cog float, sog float, true_heading int, rate_of_turn smallint",
    REPORT_KEY,
    "produced_at",
    clustered=True,
)
ACTIVITY = Layout(
    "vessel_activity",
    "user_id string, hour timestamp, messages_count bigint, avg_speed double, min_speed float, max_speed float, "
    "is_complete boolean",
    ("user_id", "hour"),
    "hour",
)
LAST_POSITION = Layout(
    "vessel_last_position",
    "user_id string, latitude double, longitude double, sog float, cog float, navigational_status smallint, "
    "true_heading int, last_seen_at timestamp, total_messages bigint",
    ("user_id",),
)
MAIN_TABLES = (RAW, STAGING, ACTIVITY, LAST_POSITION)

STAGING_LOG = Layout(
    "staging_log",
    "run_no int, user_id string, produced_at timestamp, action string, consumed_at timestamp, "
    "previous_consumed_at timestamp, sog float",
    ("run_no", *REPORT_KEY),
)
FEED_QUARANTINE = Layout(
    "feed_quarantine",
    "received_at timestamp, payload string, reason string",
    ("received_at",),
    "received_at",
)
TOPIC_QUARANTINE = Layout(
    "topic_quarantine",
    "topic_partition int, record_offset bigint, consumed_at timestamp, reason string, field_name string, "
    "payload string",
    ("topic_partition", "record_offset", "consumed_at"),
    "consumed_at",
)


class Warehouse:
    """Provides access to the raw table, staging and the two marts, plus their quarantines, logs and checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._root = Folder(spark, self.path)
        self._tables: dict[Layout, Table] = {}
        self._databases: dict[str, Database] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, layout: Layout) -> Table:
        """Return the table with this layout, whether or not it has been written yet."""
        if layout is RAW and self.numbered_topic.exists():
            layout = TRACED_RAW
        if layout not in self._tables:
            table_cls = BucketedTable if layout.buckets else Table
            self._tables[layout] = table_cls(
                self.spark, f"{self.path}/{layout.name}", layout, self._announce
            )
            # An earlier job may have been interrupted between writing the table and updating its view.
            if self.declared(layout.name) in (None, layout):
                self._announce(self._tables[layout])
        return self._tables[layout]

    def holds(self, name: str) -> bool:
        """Return whether a table, or any other directory, with this name exists in the warehouse."""
        return self._root.exists(name)

    def declare(self, layout: Layout) -> None:
        """Register the layout of a user-defined table so that later jobs and SQL queries can find it."""
        while self.declared(layout.name) != layout:
            version = len(self._root.glob(f"_layouts/{layout.name}/*.json"))
            self._root.publish_text(
                f"_layouts/{layout.name}/{version:06d}.json",
                json.dumps(asdict(layout), indent=1),
            )

    def declared(self, name: str) -> Layout | None:
        """Return the latest layout declared under this name, if any."""
        files = self._root.glob(f"_layouts/{name}/*.json")
        if not files:
            return None
        layout = Layout(**json.loads(self._root.read_text(files[-1])))
        return replace(
            layout,
            key=tuple(layout.key),
            descriptions=tuple(map(tuple, layout.descriptions)),
        )

    def layouts(self, others: Sequence[Layout] = ()) -> list[Layout]:
        """Return the layouts of the four main tables, any `others`, and all declared tables."""
        declared = (
            self.declared(folder.rpartition("/")[2])
            for folder in self._root.glob("_layouts/*")
        )
        return list(dict.fromkeys((*MAIN_TABLES, *others, *filter(None, declared))))

    def define(self, routine: Routine) -> None:
        """Create or replace a SQL UDF, making it available to later models and in every published database.

        It may reference the main tables and previously defined functions. It is first validated in an isolated session,
        so nothing changes if Spark can't resolve it, or if it would break another function or shadow a built-in.

        New functions are immediately visible to open sessions. However, Spark caches a function in each session that
        has called it, so only other sessions see a replaced definition.
        """
        while _latest_routines_by_name(self.functions()).get(routine.name) != routine:
            history = self.functions()
            sandbox = clone_session(self.spark)
            for layout in MAIN_TABLES:
                table = self.table(layout)
                Table(
                    sandbox, table.path, table.layout
                ).read_partitioned().createOrReplaceTempView(layout.name)
            define_functions(sandbox)
            if (routine.name,) in sandbox.sql("SHOW FUNCTIONS").collect():
                raise ValueError(f"{routine.name} is the name of a built-in function")
            for definition in (
                *history,
                routine,
                *_latest_routines_by_name([*history, routine]).values(),
            ):
                definition.create(sandbox)
            self._root.publish_text(
                f"_functions/{len(history):06d}.json",
                json.dumps(routine._asdict(), indent=1),
            )
        for database in self._published_in():
            self.publish(database.name)

    def functions(self) -> list[Routine]:
        """Return all SQL UDF definitions, oldest first, so dependencies resolve and newer ones override older ones."""
        return [
            Routine(**json.loads(self._root.read_text(file)))
            for file in self._root.glob("_functions/*.json")
        ]

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.path}/checkpoints/{job_name}"

    @property
    def topic(self) -> str:
        """The directory of the file-based topic, for deployments without a broker."""
        return f"{self.path}/topic"

    @cached_property
    def numbered_topic(self) -> NumberedTopic:
        """The topic in that same directory, for deployments that assign offsets to their records."""
        return NumberedTopic(self.spark, self.topic)

    @property
    def raw(self) -> Table:
        return self.table(RAW)

    @property
    def staging(self) -> Table:
        return self.table(STAGING)

    @property
    def activity(self) -> Table:
        return self.table(ACTIVITY)

    @property
    def last_position(self) -> Table:
        return self.table(LAST_POSITION)

    @property
    def staging_log(self) -> Table:
        return self.table(STAGING_LOG)

    @property
    def feed_quarantine(self) -> Table:
        return self.table(FEED_QUARANTINE)

    @property
    def topic_quarantine(self) -> Table:
        return self.table(TOPIC_QUARANTINE)

    def publish(self, database_name: str, others: Sequence[Layout] = ()) -> None:
        """Register the tables and SQL functions in a Spark catalog database so that plain SQL can reference them.

        Any later job that writes a table of this warehouse also updates its view, so readers don't need to refresh or
        import this package. `DROP DATABASE <database_name> CASCADE` unpublishes the tables and leaves their data intact.
        """
        database = self.database(database_name)
        for layout in self.layouts(others):
            database.publish(self.table(layout))
        define_functions(database.session, self.functions(), temporary=False)

    @contextmanager
    def published(self) -> Iterator[str]:
        """Publish the warehouse to a temporary database, yield its name, and drop it on exit."""
        database_name = f"wakeline_{uuid.uuid4().hex}"
        try:
            self.publish(database_name)
            yield database_name
        finally:
            self.spark.sql(f"DROP DATABASE IF EXISTS {database_name} CASCADE")

    def sql(self, statement: str, others: Sequence[Layout] = ()) -> DataFrame:
        """Run SQL against the current snapshot of the tables, without publishing them."""
        self.register_views(others=others)
        return self.spark.sql(statement)

    def register_views(
        self, raw: DataFrame | None = None, others: Sequence[Layout] = ()
    ) -> None:
        """Register the SQL functions and a temporary view of each table's current snapshot, for use in `spark.sql`.

        Unlike the views from `publish`, these are session-scoped and don't reflect later writes. Don't read a table by
        its path, which also contains replaced and expired files.

        Views of time-partitioned tables include the partition columns `yyyymm` and `day`; filter on
        them for partition pruning. Pass `raw` if the raw history is stored outside this warehouse.
        """
        for layout in self.layouts(others):
            if layout is RAW and raw is not None:
                df = raw.withColumns(
                    {"yyyymm": yyyymm(RAW.time), "day": utc_day(RAW.time)}
                )
            else:
                df = self.table(layout).read_partitioned()
            df.createOrReplaceTempView(layout.name)
        define_functions(self.spark, self.functions())

    def database(self, name: str) -> Database:
        """Return the named catalog database for this warehouse, whether or not anything is published in it yet."""
        if name not in self._databases:
            self._databases[name] = Database(
                self.spark, name, self._root / f"_catalog/{name}"
            )
        return self._databases[name]

    def _published_in(self) -> list[Database]:
        """List the published databases. Each has a directory in the warehouse so that any job can discover it."""
        return [
            self.database(folder.rpartition("/")[2])
            for folder in self._root.glob("_catalog/*")
        ]

    def _announce(self, table: Table) -> None:
        for database in self._published_in():
            database.publish(table)


def _latest_routines_by_name(definitions: Sequence[Routine]) -> dict[str, Routine]:
    return {routine.name: routine for routine in definitions}
