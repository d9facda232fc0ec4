"""Publish stored tables as views in the Spark catalog, so any session can query them by name.

Each view is backed by an external table whose partitions are the written folders. The view filters to the partitions of
one version, so a single `ALTER VIEW` atomically switches all readers to the next version. Spark resolves a view and its
partitions for each query, and written folders are immutable, so open sessions need no `REFRESH`.

Spark's in-memory catalog is shared only between sessions of one application. Other applications need a shared metastore
or must sync their own catalog with the warehouse; see `plans.following`.
"""

import re
import zlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

from wakeline.session import clone_session
from wakeline.sources.files import Folder
from wakeline.sources.table import CHANGES_KEPT_FOR_READERS, Layout, Table, Version

_PARTITIONS_PER_STATEMENT = 200


class Database:
    """A database of views over one warehouse's tables. Its dedicated `session` uses it as the current database."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", name):
            raise ValueError(
                f"A database's name may hold only small letters, digits and underscores, unlike {name!r}"
            )
        self.name, self._location = name, location
        self.session = clone_session(spark)

    def publish(self, table: Table) -> None:
        """Point the table's view at its latest version, creating any missing catalog objects.

        Concurrent writers may publish out of order, so each retries until the view matches the latest version.
        """
        self._open()
        view_name = table.layout.name
        catalog = self.session.catalog
        while True:
            version = table.version()
            external_table = self._external_table(table, version)
            select_sql = _build_select_sql(table.layout, external_table, version)
            if not catalog.tableExists(view_name):
                ddl_command = "CREATE VIEW IF NOT EXISTS"
            elif (
                self.session.sql(f"SHOW CREATE TABLE `{view_name}`")
                .first()[0]
                .rstrip()
                .endswith(select_sql)
            ):
                return
            else:
                ddl_command = "ALTER VIEW"
            self._list_partitions(external_table, table, version)
            self.session.sql(f"{ddl_command} `{view_name}` AS {select_sql}")

    def _open(self) -> None:
        self.session.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {literal(self._location)}"
        )
        location = self.session.catalog.getDatabase(self.name).locationUri
        if Folder(self.session, unquote(location)).path != self._location:
            raise ValueError(f"The database {self.name} belongs to {location}")
        self.session.catalog.setCurrentDatabase(self.name)

    def _external_table(self, table: Table, version: Version) -> str:
        """Ensure the external table exists and return its name, which hashes the definition because readers cache it."""
        layout = table.layout
        partition_types = _partition_types(table.layout)
        descriptions = version.descriptions | dict(layout.descriptions)
        column_types = {
            field.name: field.dataType.simpleString() for field in layout.struct
        } | partition_types
        columns = (
            f"`{name}` {data_type}"
            + (
                f" COMMENT {literal(descriptions[name])}"
                if name in descriptions
                else ""
            )
            for name, data_type in column_types.items()
        )
        definition = f"({', '.join(columns)}) USING parquet PARTITIONED BY ({_quote_columns(partition_types)})"
        if layout.buckets:
            sort_columns = _quote_columns(layout.key)
            definition += f" CLUSTERED BY (`{layout.bucket_by}`) SORTED BY ({sort_columns}) INTO {layout.buckets} BUCKETS"
        definition += f" LOCATION {literal(table.path)}"
        name = f"files_of_{layout.name}_{zlib.crc32(definition.encode()):08x}"
        if not self.session.catalog.tableExists(name):
            self.session.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        return name

    def _list_partitions(
        self, external_table: str, table: Table, version: Version
    ) -> None:
        """Register the version's partitions, and periodically drop those that running queries no longer need."""
        registered = {
            name
            for (name,) in self.session.sql(
                f"SHOW PARTITIONS {external_table}"
            ).collect()
        }
        for specs in _batch_partition_specs(_partition_folders(version) - registered):
            self.session.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        if version.number and version.number % CHANGES_KEPT_FOR_READERS == 0:
            retained_versions = range(
                version.number - CHANGES_KEPT_FOR_READERS + 1,
                table.version().number + 1,
            )
            for specs in _batch_partition_specs(
                registered.difference(
                    *(
                        _partition_folders(table.version(number))
                        for number in retained_versions
                    )
                )
            ):
                # The table is external, so dropping partitions does not delete their files.
                self.session.sql(
                    f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(specs)}"
                )


def literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_select_sql(layout: Layout, external_table: str, version: Version) -> str:
    """Build the SELECT for one version. Its predicates are evaluated during file listing and have no per-row cost."""
    partition_columns = list(_partition_types(layout))
    folders = _partition_folders(version)
    predicates = [
        _build_in_predicate(
            "`write`",
            {folder.split("/")[0].removeprefix("write=") for folder in folders},
        )
    ]
    if layout.time:
        predicates.append(
            _build_in_predicate(
                "concat('write=', `write`, '/yyyymm=', yyyymm, '/day=', day)", folders
            )
        )
    if individual_files := set(version.folders) - folders:
        path_expr = (
            f"substring_index(_metadata.file_path, '/', -{len(partition_columns) + 1})"
        )
        is_partly_replaced = _build_in_predicate(
            f"substring_index({path_expr}, '/', {len(partition_columns)})",
            folders - set(version.folders),
        )
        predicates.append(
            f"(NOT {is_partly_replaced} OR {_build_in_predicate(path_expr, individual_files)})"
        )
    return f"SELECT {_quote_columns([*layout.columns, *partition_columns[1:]])} FROM {external_table} WHERE {' AND '.join(predicates)}"


def _partition_folders(version: Version) -> set[str]:
    return {re.sub(r"/part-[^/]*$", "", name) for name in version.folders}


def _partition_types(layout: Layout) -> dict[str, str]:
    return {"write": "string"} | (
        {"yyyymm": "int", "day": "date"} if layout.time else {}
    )


def _batch_partition_specs(folders: Iterable[str]) -> list[list[str]]:
    """Build `PARTITION` clauses for `folders`, in batches that each fit in one statement."""
    partitions = (
        (segment.split("=") for segment in folder.split("/"))
        for folder in sorted(folders)
    )
    specs = [
        f"PARTITION ({', '.join(f'`{name}` = {literal(value)}' for name, value in partition)})"
        for partition in partitions
    ]
    return [
        specs[i : i + _PARTITIONS_PER_STATEMENT]
        for i in range(0, len(specs), _PARTITIONS_PER_STATEMENT)
    ]


def _build_in_predicate(value: str, texts: set[str]) -> str:
    return (
        f"{value} IN ({', '.join(map(literal, sorted(texts)))})" if texts else "false"
    )


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)
