"""Extract strictly typed fields from JSON string columns.

A field must be a top-level key with exactly the declared name and JSON type. Anything else is
null, such as a quoted number, a number where a string is expected, or any field of malformed JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    repeat,
    schema_of_variant,
    size,
    when,
)

from riskloom.functions.text import format_plain_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The characters that a JSON number, boolean, array or object can start with.
_NON_STRING_STARTS = "-0123456789tf[{"


class JsonFieldType(Enum):
    NUMBER = "a JSON number, as a double"
    TEXT = "a JSON string"
    SCALAR = "a JSON number or string, as display text"
    OBJECT = "a JSON object, as JSON text"


def _with_parsed_json(
    df: DataFrame,
    json_col: str,
    schema: str,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into ``_body``; null unless it is exactly one JSON value.

    On its own, ``from_json`` ignores trailing content and accepts an object as a single-element
    array. The input is therefore wrapped in a two-element array, followed by a sentinel. Input
    containing a closing bracket could end that array early, but it can't forge the sentinel, which
    in that case is as long as the entire input.
    """
    sentinel_length = when(
        col(json_col).contains("]"), octet_length(json_col)
    ).otherwise(0)
    prefix, suffix = sentinel_template.split("SEAL")
    sentinel = repeat(lit("x"), sentinel_length)
    wrapped = concat(lit("["), json_col, lit(f",{prefix}"), sentinel, lit(f"{suffix}]"))
    parsed_df = df.withColumn(
        "_pair", from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
    )
    has_sentinel = (
        octet_length(get_sentinel(get("_pair", 1)).cast("string")) == sentinel_length
    )
    body = when((size("_pair") == 2) & has_sentinel, get("_pair", 0))
    return parsed_df.withColumn("_body", body).drop("_pair")


def with_json_elements(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add the elements of a JSON array as variants, or null if the input isn't a JSON array."""
    parsed_df = _with_parsed_json(
        df, json_col, "array<variant>", '["SEAL"]', lambda x: get(x, 0)
    )
    return parsed_df.withColumnRenamed("_body", output_col)


def _extract_field(json_col: str, name: str, field_type: JsonFieldType) -> Column:
    """Return a field of ``_body``, or null if it doesn't have the declared JSON type.

    Parsing as a string loses the type: 3 looks the same as "3". The first character is nearly
    always enough to identify a string. Only ambiguous values are parsed again as a variant, whose
    type is exact but several times more expensive to inspect.
    """
    value = col("_body")[name]
    if field_type is JsonFieldType.NUMBER:
        return value
    variant = from_json(json_col, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]
    json_type = schema_of_variant(variant)
    if field_type is JsonFieldType.OBJECT:
        return when(value.startswith("{") & json_type.startswith("OBJECT"), value)
    is_unambiguous = value.isNull() | ~F.ascii(value).isin(
        *map(ord, _NON_STRING_STARTS)
    )
    if field_type is JsonFieldType.TEXT:
        return when(is_unambiguous | (json_type == "STRING"), value)
    is_number = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    formatted_number = format_plain_number(value.try_cast("double"))
    checked_value = when(json_type == "STRING", value).when(is_number, formatted_number)
    return when(is_unambiguous | (octet_length(value) == 1), value).otherwise(
        checked_value
    )


def with_json_fields(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, JsonFieldType],
    is_object_col: str | None = None,
) -> DataFrame:
    """Add one column per declared field of ``json_col``, ignoring all other keys.

    ``is_object_col`` names an optional column that indicates whether the input is a JSON object.
    """
    if not fields:
        return df
    ddl_fields = (
        f"`{name}`: {'double' if field_type is JsonFieldType.NUMBER else 'string'}"
        for name, field_type in fields.items()
    )
    columns = {
        name: _extract_field(json_col, name, field_type)
        for name, field_type in fields.items()
    }
    if is_object_col:
        columns[is_object_col] = col("_body").isNotNull()
    schema = f"struct<{', '.join(ddl_fields)}, _seal: string>"
    parsed_df = _with_parsed_json(
        df, json_col, schema, '{"_seal":"SEAL"}', lambda x: x["_seal"]
    )
    # The parser treats a syntax error inside a requested field as a type mismatch and continues.
    # If any field is null, validate the syntax by parsing again with an empty schema.
    has_null_field = reduce(or_, (col("_body")[name].isNull() for name in fields))
    is_malformed = (
        has_null_field
        & from_json(json_col, "array<struct<>>", _STRICT_JSON_OPTIONS).isNull()
    )
    validated_df = parsed_df.withColumn("_body", when(~is_malformed, col("_body")))
    return validated_df.withColumns(columns).drop("_body")
