"""Parse the JSON payloads of scoring requests into typed rows and model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from riskloom.functions.clinical import encode_pressure_level
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.text import translate
from riskloom.operators.documents import JsonFieldType, with_json_fields
from riskloom.operators.layout import spread, filter_without_pushdown
from riskloom.schemas import MEASURES, PRESSURE_CODE

OK, EMPTY, MALFORMED = "ok", "empty", "malformed"
ERROR_MESSAGES = {
    EMPTY: "No input data provided",
    MALFORMED: "The request isn't a JSON object",
}

_EMPTY_PAYLOAD_PATTERN = r"^\s*+(?:null|\{\s*+\}|\[\s*+\])?\s*+\z"


def parse_payloads(
    requests_df: DataFrame, feature_names: Sequence[str] = ()
) -> DataFrame:
    """Parse payloads into ``status``, the measures, ``bp_category`` and any extra model features.

    Only invalid requests retain their raw payload, as ``unusable_payload``. Supports streaming.
    """
    fields = {
        name: JsonFieldType.NUMBER
        for name in (*MEASURES, *feature_names)
        if name != PRESSURE_CODE
    }
    parsed_df = with_json_fields(
        requests_df,
        "payload",
        {**fields, "bp_category": JsonFieldType.TEXT},
        "_is_object",
    )
    is_empty = coalesce("payload", lit("")).rlike(_EMPTY_PAYLOAD_PATTERN)
    status = when(is_empty, EMPTY).when(col("_is_object"), OK).otherwise(MALFORMED)
    return parsed_df.withColumn("status", status).select(
        *(name for name in requests_df.columns if name != "payload"),
        "status",
        *fields,
        "bp_category",
        when(col("status") != OK, col("payload")).alias("unusable_payload"),
    )


def parse_distinct_requests(
    requests_df: DataFrame, feature_names: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate requests before the shuffle, then parse each one once."""
    payloads_df = requests_df.select("request_id", "payload").distinct()
    return parse_payloads(spread(payloads_df, "request_id"), feature_names)


def filter_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Keep requests whose payload is a JSON object with at least one key."""
    return filter_without_pushdown(parsed_df, col("status") == OK)


def response_or_error_columns(verdict: Column, response: Column) -> list[Column]:
    """Populate ``verdict`` and ``response`` for valid requests, ``error`` and payload otherwise."""
    is_valid = col("status") == OK
    return [
        when(is_valid, verdict).alias("verdict"),
        when(is_valid, response).alias("response"),
        translate(col("status"), ERROR_MESSAGES).alias("error"),
        col("unusable_payload"),
    ]


def get_input_feature(df: DataFrame, name: str) -> Column:
    """Return a model feature from request or patient data, or null if missing or invalid."""
    if name == PRESSURE_CODE:
        return encode_pressure_level("bp_category").cast("double")
    is_numeric = dict(df.dtypes).get(name, "string") != "string"
    return finite_or_null(name) if is_numeric else lit(None).cast("double")


def align_features(
    df: DataFrame, names: Sequence[str], n_features: int | None = None
) -> Column:
    """Build a feature array in model order, with nulls as 0, truncated to ``n_features`` if set."""
    if n_features is not None and n_features > len(names):
        raise ValueError(
            f"The model expects {n_features} features, but only {len(names)} are listed"
        )
    values = (
        coalesce(get_input_feature(df, name), lit(0.0)) for name in names[:n_features]
    )
    return array(*values).cast("array<double>")
