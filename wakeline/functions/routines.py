"""SQL UDFs that expose the warehouse's business logic to models and dashboards.

They are built from the same codes and constants as the column expressions. Spark inlines them, so they add no overhead
and don't block predicate pushdown. Use `DESCRIBE FUNCTION EXTENDED <name>` to see a function's description.

To define a custom function, put an expression or query in a file named after the function. The file's comments become
its description, except for two settings of the form `-- <setting>: <value>`:

    takes    parameters with their types and optional defaults; omit for no parameters
    returns  a data type, or TABLE; required
"""

import re
from collections.abc import Sequence
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from wakeline.functions.clock import DAY, HOUR, to_micros
from wakeline.functions.geo import EARTH_RADIUS_M
from wakeline.schemas import (
    NOT_AVAILABLE,
    RAW_COLUMNS,
    REPORT_FIELDS,
    REPORT_KEY,
    STATUS_LABELS,
    UNDEFINED_STATUS,
)
from wakeline.sources.catalog import literal

_COMMENT_PATTERN = re.compile(r"^--[ \t]*(?:(takes|returns):)?(.*)$", re.MULTILINE)


class Routine(NamedTuple):
    """A SQL function definition. `returns` is a data type, or TABLE for a table-valued function."""

    signature: str
    returns: str
    purpose: str
    body: str

    @property
    def name(self) -> str:
        return self.signature.partition("(")[0]

    @classmethod
    def of(cls, name: str, text: str) -> "Routine":
        """Parse a function definition from the contents of a SQL file."""
        comments = [
            (key, value.strip()) for key, value in _COMMENT_PATTERN.findall(text)
        ]
        settings = dict(comments)
        description = " ".join(value for key, value in comments if not key)
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} can't be the name of a function")
        if not settings.get("returns"):
            raise ValueError(f"{name} needs a line `-- returns: <type or TABLE>`")
        return cls(
            f"{name}({settings.get('takes', '')})",
            settings["returns"],
            description,
            _COMMENT_PATTERN.sub("", text).strip(),
        )

    @classmethod
    def load(cls, path: str) -> "Routine":
        """Load a function from a `.sql` file on the submitting machine, or a bundled example by name."""
        source = (
            Path(path)
            if path.endswith(".sql")
            else files("wakeline") / "models" / "functions" / f"{path}.sql"
        )
        return cls.of(Path(path).stem, source.read_text(encoding="utf-8"))

    def create(self, spark: SparkSession, temporary: bool = True) -> None:
        """Register the function in the session if `temporary`, otherwise in the current database."""
        header = f"CREATE OR REPLACE {'TEMPORARY ' * temporary}FUNCTION {self.signature} RETURNS {self.returns}"
        spark.sql(f"{header} COMMENT {literal(self.purpose)} RETURN {self.body}")


def _slot_start_sql(width_micros: int) -> str:
    return f"(unix_micros(moment) - pmod(unix_micros(moment), {width_micros}))"


SCALAR_FUNCTIONS = (
    Routine(
        "status_label(code INT)",
        "STRING",
        "A navigational status in words",
        f"CASE code {' '.join(f'WHEN {code} THEN {literal(label)}' for code, label in STATUS_LABELS.items())} "
        f"ELSE {literal(UNDEFINED_STATUS)} END",
    ),
    *(
        Routine(
            f"known_{field.name}(sent {field.stored_type})",
            field.stored_type,
            f"A raw {field.name}, or null for its not-available code",
            f"CASE WHEN sent != CAST({NOT_AVAILABLE[field.name]} AS {field.stored_type}) THEN sent END",
        )
        for field in REPORT_FIELDS
        if field.name in NOT_AVAILABLE
    ),
    Routine(
        "has_position(latitude DOUBLE, longitude DOUBLE)",
        "BOOLEAN",
        "Whether coordinates lie on the globe",
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180",
    ),
    Routine(
        "distance_m(lat_1 DOUBLE, lon_1 DOUBLE, lat_2 DOUBLE, lon_2 DOUBLE)",
        "DOUBLE",
        "The great-circle distance in metres; null if a coordinate is",
        f"""CASE WHEN lat_1 + lon_1 + lat_2 + lon_2 IS NOT NULL THEN {2 * EARTH_RADIUS_M}D * asin(sqrt(least(1D,
            pow(sin(radians(lat_2 - lat_1) / 2), 2)
            + cos(radians(lat_1)) * cos(radians(lat_2)) * pow(sin(radians(lon_2 - lon_1) / 2), 2)))) END""",
    ),
    Routine(
        "seconds_between(earlier TIMESTAMP, later TIMESTAMP)",
        "DOUBLE",
        "The time from one moment to another, with fractions",
        "(unix_micros(later) - unix_micros(earlier)) / 1e6",
    ),
    Routine(
        "utc_hour(moment TIMESTAMP)",
        "TIMESTAMP",
        "The start of the UTC clock hour, whatever the time zone of the session",
        f"timestamp_micros({_slot_start_sql(to_micros(HOUR))})",
    ),
    Routine(
        "utc_day(moment TIMESTAMP)",
        "DATE",
        "The UTC date, whatever the time zone of the session",
        f"date_from_unix_date(CAST({_slot_start_sql(to_micros(DAY))} div {to_micros(DAY)} AS INT))",
    ),
)

_PERIOD_PARAMS = (
    "since TIMESTAMP DEFAULT TIMESTAMP '0001-01-01 00:00:00Z', "
    "until TIMESTAMP DEFAULT TIMESTAMP '+10000-01-01 00:00:00Z'"
)
_VERSION_COLUMNS = [f"`{name}`" for name in RAW_COLUMNS if name not in REPORT_KEY]
_VERSION_ORDER = ", ".join(f"{name} DESC" for name in _VERSION_COLUMNS)

# Tie-breakers that come after the coordinates can't change a report's position.
_POSITION_ORDER = ", ".join(
    f"{name} DESC"
    for name in _VERSION_COLUMNS[: _VERSION_COLUMNS.index("`latitude`") + 1]
)

TABLE_FUNCTIONS = (
    Routine(
        f"latest_reports({_PERIOD_PARAMS})",
        "TABLE",
        "The winning version of each raw report of a period, with its values as stored",
        f"""SELECT * EXCEPT (version_no) FROM (
            SELECT {", ".join(f"`{name}`" for name in RAW_COLUMNS)},
                   row_number() OVER (PARTITION BY produced_at, user_id ORDER BY {_VERSION_ORDER}) AS version_no
            FROM position_reports
            WHERE day >= utc_day(since) AND day <= utc_day(until) AND produced_at >= since AND produced_at < until
        ) WHERE version_no = 1""",
    ),
    # Partition the windows by vessel and hour to limit skew, since one id may account for a third of all fixes. A single
    # shuffle is reused for version deduplication, the next-fix window and the join that links each hour's last fix to
    # the next hour's first. The join keys must be non-nullable, or Spark would add a null filter to one side and prevent
    # exchange reuse. If a query doesn't read `winner`, its columns are pruned from the shuffle.
    Routine(
        f"fix_steps({_PERIOD_PARAMS})",
        "TABLE",
        "Each fix of a period, with when and where its vessel was next heard, if that was within an hour",
        f"""WITH versions AS (
            SELECT coalesce(concat('#', user_id), '') AS vessel, produced_at, {", ".join(_VERSION_COLUMNS)},
                   coalesce(unix_micros(utc_hour(produced_at)) div {to_micros(HOUR)}, 0) AS hour_no
            FROM position_reports
            WHERE day >= utc_day(since) AND day <= utc_day(until + INTERVAL 1 HOUR)
              AND produced_at >= since AND produced_at < until + INTERVAL 1 HOUR
        ),
        fixes AS (
            SELECT * FROM (
                SELECT vessel, hour_no, produced_at, latitude, longitude,
                       lag(produced_at) OVER (PARTITION BY vessel, hour_no ORDER BY produced_at, {_POSITION_ORDER})
                           AS previous_at,
                       max(struct({", ".join(_VERSION_COLUMNS)})) OVER (
                           PARTITION BY vessel, hour_no ORDER BY produced_at RANGE BETWEEN CURRENT ROW AND CURRENT ROW
                       ) AS winner
                FROM versions
            ) WHERE previous_at IS DISTINCT FROM produced_at AND has_position(latitude, longitude)
        ),
        openings AS (
            SELECT vessel, hour_no - 1 AS hour_no, min(produced_at) AS first_at,
                   min_by(latitude, produced_at) AS first_latitude, min_by(longitude, produced_at) AS first_longitude
            FROM fixes GROUP BY vessel, fixes.hour_no
        ),
        followed AS (
            SELECT *, coalesce(
                lead(struct(produced_at, latitude, longitude)) OVER (PARTITION BY vessel, hour_no ORDER BY produced_at),
                struct(first_at AS produced_at, first_latitude AS latitude, first_longitude AS longitude)
            ) AS successor
            FROM fixes LEFT JOIN openings USING (vessel, hour_no)
        )
        SELECT CASE WHEN vessel != '' THEN substr(vessel, 2) END AS user_id, produced_at, latitude, longitude,
               winner.sog AS sog, winner.cog AS cog, winner.navigational_status AS navigational_status,
               soon.produced_at AS next_at, soon.latitude AS next_latitude, soon.longitude AS next_longitude
        FROM (
            SELECT *, CASE WHEN seconds_between(produced_at, successor.produced_at) <= 3600 THEN successor END AS soon
            FROM followed WHERE produced_at < until
        )""",
    ),
    Routine(
        "vessel_track(vessel STRING, since TIMESTAMP, until TIMESTAMP)",
        "TABLE",
        "The staged fixes of one vessel from one moment up to another; other days and vessels are skipped",
        """SELECT produced_at, latitude, longitude, sog, cog, status_label(navigational_status) AS navigational_status
        FROM stg_position_reports
        WHERE user_id = vessel AND day >= utc_day(since) AND day <= utc_day(until)
          AND produced_at >= since AND produced_at < until AND has_position(latitude, longitude)""",
    ),
    Routine(
        "status_chart(as_of TIMESTAMP)",
        "TABLE",
        "How many of the vessels heard since an hour before a moment carry each status label",
        """SELECT label AS navigational_status, count(*) AS vessel_cnt
        FROM (SELECT status_label(navigational_status) AS label
              FROM vessel_last_position WHERE last_seen_at >= as_of - INTERVAL 1 HOUR)
        GROUP BY label""",
    ),
)


def define_functions(
    spark: SparkSession, custom_routines: Sequence[Routine] = (), temporary: bool = True
) -> None:
    """Register the built-in and custom functions in the session if `temporary`, otherwise in the current database.

    The main tables must already be available in the session.
    """
    for routine in (*SCALAR_FUNCTIONS, *TABLE_FUNCTIONS, *custom_routines):
        routine.create(spark, temporary)
