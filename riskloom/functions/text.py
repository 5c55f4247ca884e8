"""Display formatting for numbers, dates and names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    date_format,
    left,
    lit,
    replace,
    split,
    substr,
    transform,
    upper,
    url_decode,
    when,
)


def translate(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a small static mapping, returning null if there is no match."""
    (first_key, first_result), *rest = mapping.items()
    case_expr = when(value == first_key, first_result)
    for key, result in rest:
        case_expr = case_expr.when(value == key, result)
    return case_expr


def format_plain_number(value: Column) -> Column:
    """Format a number with no exponent or trailing zeros: 45.0 as '45', 40.5 as '40.5'."""
    return call_function("format_number", value + 0.0, lit("0." + "#" * 40))


def format_percent(percentage: Column, decimals: int) -> Column:
    """Format a percentage like '41.0%', rounding half up."""
    pattern = lit(("0." + "0" * decimals).rstrip("."))
    formatted = call_function("format_number", F.round(percentage, decimals), pattern)
    return concat(formatted, lit("%"))


def format_long_date(timestamp: Column) -> Column:
    """Format a date like 'March 5, 2025', or return 'N/A' if it is null."""
    date = timestamp.cast("date")
    return coalesce(date_format(date, "MMMM d, yyyy"), lit("N/A"))


def display_name(name: Column | str) -> Column:
    """Format 'tuned_RF_v2' as 'Tuned RF V2'. Unlike ``initcap``, this keeps existing capitals."""
    words = transform(
        split(name, "_"),
        lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2))),
    )
    return array_join(words, " ")


def unescape_path(uri: Column | str) -> Column:
    """Percent-decode a file URI. Unlike form decoding, this preserves '+'."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
