"""Expressions for decoding status codes and sentinel values in position reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.schemas import (
    NOT_AVAILABLE,
    REPORT_FIELDS,
    STATUS_LABELS,
    UNDEFINED_STATUS,
)

# Speed thresholds in knots: a vessel is idle below the first and under way at or above the second.
IDLE_BELOW_KN = 0.5
UNDER_WAY_KN = 2

_STORED_TYPES = {field.name: field.stored_type for field in REPORT_FIELDS}


def not_available_code(field_name: str) -> Column:
    """Return a field's not-available sentinel in its stored type, since the double 102.3 never equals a float."""
    return F.lit(NOT_AVAILABLE[field_name]).cast(_STORED_TYPES[field_name])


def null_if_unavailable(field_name: str) -> Column:
    """Replace a raw column's not-available sentinel with null."""
    return F.when(
        F.col(field_name) != not_available_code(field_name), F.col(field_name)
    )


def status_label(code: Column) -> Column:
    """Map a navigational status code to its label."""
    labels = F.create_map(
        *(F.lit(item) for pair in STATUS_LABELS.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(labels, code.cast("int")), F.lit(UNDEFINED_STATUS)
    )


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN. Relies on Spark ordering NaN above every other number."""
    return F.abs(value) < float("inf")
