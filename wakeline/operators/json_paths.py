"""Key path discovery for JSON documents with no declared schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import changed_settings
from wakeline.sources.scratch import materialize

# The quantifiers are possessive, so that a string of any length is matched without backtracking.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+"'

# Maps the prefix of a variant's schema to its JSON type. Any other prefix is a number.
_JSON_TYPES = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
}


def json_shape(document: Column | str) -> Column:
    """Normalize valid JSON by emptying string values and replacing numbers with 0, preserving keys and types.

    Millions of messages share a few dozen shapes, so grouping by shape leaves very few documents to parse.
    """
    strings_emptied = F.regexp_replace(
        document, rf'("{_STRING_BODY})\s*+(:)|("){_STRING_BODY}|\s++', "$1$2$3$3"
    )
    return F.regexp_replace(
        strings_emptied,
        rf'\G((?:[^"0-9-]++|"{_STRING_BODY})*+)[-0-9][-+.eE0-9]*+',
        r"$1\0",
    )


def explode_key_paths(rows: DataFrame, column: str) -> DataFrame:
    """Explode the JSON text in `column` into one row per nested value, at any depth, and drop `column`.

    `key_path` is the dotted path from the root, with `[]` for array elements. `json_type` is object,
    array, string, number, boolean or null. If an object has duplicate keys, the last value is used.
    """
    spark = rows.sparkSession
    passthrough_cols = [name for name in rows.columns if name != column]
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(F.schema_of_variant("value"), 1, 4)),
        F.lit("number"),
    )
    element_path = F.concat_ws("", "key_path", F.lit("[]"))
    member_path = F.concat_ws(".", "key_path", "key")
    key_path = F.when(F.col("key").isNull(), element_path).otherwise(member_path)

    levels = []
    with changed_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        parents = rows.select(
            *passthrough_cols,
            F.lit(None).cast("string").alias("key_path"),
            F.parse_json(column).alias("_node"),
        )
        while not levels or not parents.isEmpty():
            children = parents.lateralJoin(
                spark.tvf.variant_explode(F.col("_node").outer())
            )
            child_cols = (
                key_path.alias("key_path"),
                json_type.alias("json_type"),
                F.col("value").alias("_node"),
            )
            levels.append(materialize(children.select(*passthrough_cols, *child_cols)))
            parents = levels[-1].filter(F.col("json_type").isin("object", "array"))
    return reduce(DataFrame.union, (level.drop("_node") for level in levels))
