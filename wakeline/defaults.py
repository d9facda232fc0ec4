"""Default reference times for the built-in queries. The underlying jobs take their times as arguments."""

from datetime import UTC, date, datetime

AS_OF = datetime(2025, 3, 1, 0, 30, tzinfo=UTC)

# Three consecutive refreshes. The last one, at AS_OF, includes every row.
REFRESH_TIMES = (
    datetime(2025, 3, 1, 0, 0, tzinfo=UTC),
    datetime(2025, 3, 1, 0, 15, tzinfo=UTC),
    AS_OF,
)

# A refresh schedule with an outage that spans a full clock hour.
REFRESH_TIMES_WITH_OUTAGE = (
    datetime(2025, 2, 28, 22, 45, tzinfo=UTC),
    *REFRESH_TIMES[1:],
)

ACTIVITY_BUILT_AT = datetime(2025, 2, 28, 23, 30, tzinfo=UTC)
RETENTION_AS_OF = datetime(2025, 2, 28, 12, 0, tzinfo=UTC)
OVERVIEW_DAY = date(2025, 2, 28)
EXTRACT_FROM = datetime(2025, 2, 22, tzinfo=UTC)
EXTRACT_UNTIL = datetime(2025, 3, 1, 0, 15, tzinfo=UTC)

# Train/test cutoff: forecasting models are trained on earlier data and evaluated on the rest.
TRAIN_UNTIL = datetime(2025, 2, 28, tzinfo=UTC)
