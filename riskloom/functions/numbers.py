"""Numeric expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    try_divide,
    when,
)

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(*col_names: str) -> Column:
    """Check that no given column is null, NaN or infinite. Supports Parquet predicate pushdown."""
    predicates = (
        f"`{name}` > double('-inf') AND `{name}` < double('inf')" for name in col_names
    )
    return expr(" AND ".join(predicates))


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null."""
    return expr(
        f"if(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), NULL)"
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def parse_leading_decimal(text: Column | str) -> Column:
    """Parse the leading number of a string: '72.5kg' gives 72.5, 'heavy' gives null."""
    return regexp_extract(text, f"^ *({DECIMAL_PATTERN})", 1).try_cast("double")


def parse_leading_integer(text: Column | str) -> Column:
    """Parse the leading signed integer of a string: '171.5' gives 171. Null on 32-bit overflow."""
    return regexp_extract(text, f"^ *({INTEGER_PATTERN})", 1).try_cast("int")


def parse_strict_number(text: Column, data_type: str) -> Column:
    """Cast to 'int', 'bigint' or 'double'; null unless the whole string is valid for that type."""
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    return when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))
