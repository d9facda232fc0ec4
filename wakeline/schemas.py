"""Position report fields, AIS codes and input table schemas."""

from typing import NamedTuple


class Field(NamedTuple):
    """Mapping from a JSON field in the feed to a table column."""

    name: str
    feed_key: str
    json_type: str
    stored_type: str
    bounds: tuple[int, int] | None = None


# The 13 fields of an AIS position report (ITU-R M.1371, message types 1 to 3), in column order.
REPORT_FIELDS = (
    Field("message_id", "MessageID", "integer", "smallint", (0, 255)),
    Field("user_id", "UserID", "string", "string"),
    Field("longitude", "Longitude", "number", "double"),
    Field("latitude", "Latitude", "number", "double"),
    Field("position_accuracy", "PositionAccuracy", "boolean", "boolean"),
    Field("raim", "Raim", "boolean", "boolean"),
    Field("timestamp", "Timestamp", "integer", "smallint", (0, 255)),
    Field("cog", "Cog", "number", "float"),
    Field("sog", "Sog", "number", "float"),
    Field("true_heading", "TrueHeading", "integer", "int", (0, 65535)),
    Field("rate_of_turn", "RateOfTurn", "integer", "smallint", (-32768, 32767)),
    Field("navigational_status", "NavigationalStatus", "integer", "smallint", (0, 255)),
    Field(
        "special_manoeuvre_indicator",
        "SpecialManoeuvreIndicator",
        "integer",
        "smallint",
        (0, 255),
    ),
)
REPORT_COLUMNS = tuple(field.name for field in REPORT_FIELDS)
RAW_COLUMNS = ("produced_at", "consumed_at", *REPORT_COLUMNS)

# Natural key of a report. The raw table may contain multiple versions per key.
REPORT_KEY = ("user_id", "produced_at")

# Sentinel values that a transponder sends when a reading is not available.
NOT_AVAILABLE = {"cog": 360, "sog": 102.3, "true_heading": 511, "rate_of_turn": -128}
LATITUDE_NOT_AVAILABLE = 91
LONGITUDE_NOT_AVAILABLE = 181
MIN_TIME_NOT_AVAILABLE_CODE = 60


class ColumnMetadata(NamedTuple):
    """Meaning, unit and not-available sentinel value of a raw column."""

    meaning: str
    unit: str | None = None
    not_available: float | None = None

    @property
    def description(self) -> str:
        unit_suffix = f", in {self.unit}" if self.unit else ""
        return (
            self.meaning
            + unit_suffix
            + (
                ""
                if self.not_available is None
                else f"; {self.not_available} if not available"
            )
        )


COLUMN_METADATA = {
    "produced_at": ColumnMetadata(
        "When the relay received the report, in UTC; with user_id it names the report"
    ),
    "consumed_at": ColumnMetadata(
        "When this version was stored, in UTC; the latest version wins"
    ),
    "message_id": ColumnMetadata(
        "The kind of AIS message, normally 1 to 3; not a row id"
    ),
    "user_id": ColumnMetadata("The sender's MMSI as text, without padding"),
    "longitude": ColumnMetadata(
        "Position east of Greenwich", "degrees", LONGITUDE_NOT_AVAILABLE
    ),
    "latitude": ColumnMetadata(
        "Position north of the equator", "degrees", LATITUDE_NOT_AVAILABLE
    ),
    "position_accuracy": ColumnMetadata("Whether the position is good to ten metres"),
    "raim": ColumnMetadata("Whether the satellite receiver checks its own integrity"),
    "timestamp": ColumnMetadata(
        "How far into the minute the position was taken",
        "seconds",
        MIN_TIME_NOT_AVAILABLE_CODE,
    ),
    "cog": ColumnMetadata(
        "Course over ground, clockwise from north", "degrees", NOT_AVAILABLE["cog"]
    ),
    "sog": ColumnMetadata("Speed over ground", "knots", NOT_AVAILABLE["sog"]),
    "true_heading": ColumnMetadata(
        "Where the bow points, clockwise from north",
        "degrees",
        NOT_AVAILABLE["true_heading"],
    ),
    "rate_of_turn": ColumnMetadata(
        "Turning to starboard", "degrees per minute", NOT_AVAILABLE["rate_of_turn"]
    ),
    "navigational_status": ColumnMetadata(
        "What the crew says the vessel is doing, as a code from 0 to 15"
    ),
    "special_manoeuvre_indicator": ColumnMetadata(
        "1 outside and 2 during a special manoeuvre", None, 0
    ),
}

# Inclusive (min, max) range that the AIS standard defines for each coded field.
ACCEPTED_CODES = {
    "message_id": (1, 3),
    "navigational_status": (0, 15),
    "special_manoeuvre_indicator": (0, 2),
}

# Dashboard labels for the navigational status codes.
STATUS_LABELS = {
    0: "Under way using engine",
    1: "At anchor",
    2: "Not under command",
    3: "Restricted manoeuverability",
    4: "Constrained by her draught",
    5: "Moored",
    6: "Aground",
    7: "Engaged in Fishing",
    8: "Under way sailing",
    14: "AIS-SART is active",
}
UNDEFINED_STATUS = "Not defined"
AT_ANCHOR = 1
MOORED = 5
FISHING = 7
DISTRESS_STATUSES = (2, 6, 14)

RAW_SCHEMA = "produced_at timestamp, consumed_at timestamp, " + ", ".join(
    f"{field.name} {field.stored_type}" for field in REPORT_FIELDS
)
FEED_SCHEMA = "received_at timestamp, payload string"
TOPIC_SCHEMA = (
    "record_offset bigint, topic_partition int, consumed_at timestamp, payload string"
)

INPUT_SCHEMAS = {
    "position_reports": RAW_SCHEMA,
    "feed_messages": FEED_SCHEMA,
    "topic_records": TOPIC_SCHEMA,
    "vessel_registry": (
        "user_id string, vessel_name string, vessel_type string, length_m int, engine_kw int, design_speed_kn double"
    ),
    "ports": "port_id bigint, port_name string, latitude double, longitude double, radius_m double",
    "sea_zones": (
        "zone_id bigint, zone_name string, zone_kind string, speed_limit_kn double, "
        "ring array<struct<latitude: double, longitude: double>>"
    ),
    "subscription_boxes": "box_id bigint, lat_1 double, lon_1 double, lat_2 double, lon_2 double",
    "refresh_runs": "run_id bigint, started_at timestamp, succeeded boolean",
}
