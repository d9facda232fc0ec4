"""Strict JSON decoding with diagnostics for invalid payloads."""

import secrets
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_, getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.clock import parse_record_time
from wakeline.functions.codes import is_finite
from wakeline.operators.columns import with_expensive_column
from wakeline.schemas import Field

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Randomized so that a payload cannot collide with or spoof these keys.
_DOCUMENTS = f"documents_{secrets.token_hex(8)}"
_END = f"end_{secrets.token_hex(8)}"

# Strings are read as variants to preserve the JSON type, since a string column accepts any JSON value as text.
_JSON_TO_SPARK_TYPES = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "string": "variant",
    "time": "string",
    "any": "string",
}


def decode_json(rows: DataFrame, column: str, fields: Mapping[str, Field]) -> DataFrame:
    """Decode the JSON text in `column`. `fields` maps dotted, case-sensitive key paths to field definitions.

    Adds a column per field, null unless its value has the expected JSON type and range; `is_object`;
    and `absent`, the names of the missing or null fields, in the order given. Valid payloads are
    parsed once; only invalid ones are reparsed for diagnostics.
    """
    typed = with_expensive_column(
        rows,
        "_typed",
        _parse_payload(
            column,
            _build_schema(fields, lambda field: _JSON_TO_SPARK_TYPES[field.json_type]),
        ),
    )
    values = [
        _validate_field(field, _get_value_at_path("_typed", path)).alias(field.name)
        for path, field in fields.items()
    ]
    decoded = with_expensive_column(typed, "_values", F.struct(*values))

    is_valid = reduce(
        and_,
        (F.col(f"_values.{field.name}").isNotNull() for field in fields.values()),
        _is_single_object("_typed"),
    )
    diagnostics = F.struct(
        _parse_payload(column, "struct<unused: string>").alias("shape"),
        _parse_payload(column, _build_schema(fields, lambda _: "string")).alias("text"),
    )
    with_diagnostics = with_expensive_column(
        decoded, "_second", F.when(~is_valid, diagnostics)
    )

    passed_validation = F.col("_second").isNull()
    missing_fields = (
        F.when(_get_value_at_path("_second.text", path).isNull(), field.name)
        for path, field in fields.items()
    )
    return with_diagnostics.select(
        *rows.columns,
        "_values.*",
        (passed_validation | _is_single_object("_second.shape")).alias("is_object"),
        F.when(passed_validation, F.array())
        .otherwise(F.array_compact(F.array(*missing_fields)))
        .alias("absent"),
    )


def _parse_payload(column: str, schema: str) -> Column:
    """Parse the payload inside an array, followed by a sentinel, because Spark ignores content after the first value.

    The sentinel is the array's second element only if the payload is a single value that does not close the wrapper.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_DOCUMENTS}":['), F.col(column), F.lit(f',{{"{_END}":true}}]}}')
    )
    schema_with_sentinel = schema.replace("struct<", f"struct<{_END}: boolean, ", 1)
    return F.from_json(
        wrapped,
        f"{_DOCUMENTS} array<{schema_with_sentinel}>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _get_value_at_path(parsed_col: str, path: str) -> Column:
    return reduce(getitem, path.split("."), F.get(f"{parsed_col}.{_DOCUMENTS}", 0))


def _is_single_object(parsed_col: str) -> Column:
    documents = F.col(parsed_col)[_DOCUMENTS]
    is_well_formed = (
        F.col(parsed_col)["fault"].isNull()
        & (F.size(documents) == 2)
        & F.get(documents, 1)[_END]
    )
    return F.coalesce(is_well_formed & F.get(documents, 0).isNotNull(), F.lit(False))


def _validate_field(field: Field, value: Column) -> Column:
    if field.json_type == "time":
        return parse_record_time(value)
    if field.json_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if field.bounds:
        value = F.when(value.between(*field.bounds), value)
    cast_value = value.cast(field.stored_type)
    return (
        F.when(is_finite(cast_value), cast_value)
        if field.json_type == "number"
        else cast_value
    )


def _build_schema(
    fields: Mapping[str, Field], get_leaf_type: Callable[[Field], str]
) -> str:
    fields_by_key: dict[str, dict[str, Field]] = {}
    for path, field in fields.items():
        key, _, subpath = path.partition(".")
        fields_by_key.setdefault(key, {})[subpath] = field
    types = {
        key: (
            get_leaf_type(nested[""])
            if "" in nested
            else _build_schema(nested, get_leaf_type)
        )
        for key, nested in fields_by_key.items()
    }
    return (
        "struct<"
        + ", ".join(f"`{key}`: {data_type}" for key, data_type in types.items())
        + ">"
    )
