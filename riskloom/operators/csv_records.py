"""Parse typed records from the lines of CSV files that each have their own header.

Spark's CSV reader applies one column order to all files and doesn't expose line numbers, so the
lines are split here. They are joined to their file's header rather than grouped by file, so a
large file is processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    trim,
    when,
    zeroifnull,
)

from riskloom.functions.numbers import parse_strict_number
from riskloom.operators.layout import explode_without_recompute, join_lookup, spread
from riskloom.session import checkpoint_df

# Each type can hold all values of those before it.
WIDENING_TYPES = ("int", "bigint", "double", "string")

# Matches a quoted or unquoted field and its comma. Possessive to avoid backtracking on long fields.
_FIELD_PATTERN = r'( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'


def _unquote(field: Column) -> Column:
    inner = regexp_extract(field, r'(?s)^ *"(.*)" *\z', 1)
    is_quoted = field.rlike(r'(?s)^ *".*" *\z')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields without trimming them."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _filter_non_blank_csv_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(
        col("file_path").endswith(".csv") & (trim("line_text") != "")
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the ``column_names`` of every CSV file whose first line isn't blank."""
    names = transform(split_fields(col("line_text")), lambda name: trim(name))
    return (
        _filter_non_blank_csv_lines(lines_df)
        .filter("line_no = 1")
        .select("file_path", names.alias("column_names"))
    )


def _split_data_lines(
    lines_df: DataFrame, headers_df: DataFrame, how: str
) -> DataFrame:
    data_lines_df = spread(
        _filter_non_blank_csv_lines(lines_df).filter("line_no > 1"),
        "file_path",
        "line_no",
    )
    # Count the headers, since the optimiser estimates them to be nearly as large as all lines.
    headers_df = checkpoint_df(headers_df)
    joined_df = join_lookup(
        data_lines_df, headers_df, ["file_path"], how, table_rows=headers_df.count()
    )
    return joined_df.withColumn("fields", split_fields(col("line_text")))


def parse_records(
    lines_df: DataFrame, column_types: Mapping[str, str], key_col: str
) -> DataFrame:
    """Parse each data line into the declared columns, with a rejection ``reason`` if invalid."""
    headers_df = extract_headers(lines_df).select(
        "file_path",
        size("column_names").alias("n_columns"),
        array(*(array_position("column_names", name) for name in column_types)).alias(
            "places"
        ),
    )
    raw_df = _split_data_lines(lines_df, headers_df, "left").selectExpr(
        "file_path",
        "line_no",
        "line_text",
        "n_columns",
        "size(fields) AS n_fields",
        *(
            f"nullif(trim(get(fields, int(places[{i}]) - 1)), '') AS `{name}_text`"
            for i, name in enumerate(column_types)
        ),
    )
    values = {name: col(f"{name}_text") for name in column_types}
    reason = when(col("n_columns").isNull(), "the file has no header").when(
        col("n_fields") != col("n_columns"),
        format_string("expected %d fields, found %d", "n_columns", "n_fields"),
    )
    for name, data_type in column_types.items():
        if data_type != "string":
            is_invalid = expr(f"`{name}_text` IS NOT NULL AND `{name}` IS NULL")
            reason = reason.when(is_invalid, f"{name} isn't a valid {data_type}")
            values[name] = parse_strict_number(values[name], data_type)
    reason = reason.when(col(key_col).isNull(), f"{key_col} is missing")
    return raw_df.withColumns(values).select(
        "file_path", "line_no", *column_types, reason.alias("reason"), "line_text"
    )


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file, with row and non-empty value counts.

    Lines whose field count differs from their header's are ignored.
    """
    headers_df = extract_headers(lines_df)
    column_counts_df = headers_df.select(
        "file_path", size("column_names").alias("n_columns")
    )
    valid_fields = expr("if(size(fields) = n_columns, fields, NULL)")
    fields_df = _split_data_lines(lines_df, column_counts_df, "inner").withColumn(
        "fields", valid_fields
    )
    value = col("value")
    type_rank = when(value == "", None)
    for rank, data_type in enumerate(WIDENING_TYPES[:-1]):
        type_rank = type_rank.when(
            parse_strict_number(value, data_type).isNotNull(), rank
        )
    stats_df = (
        explode_without_recompute(fields_df, "fields", "place", "field")
        .withColumn("value", trim("field"))
        .groupBy("file_path", "place")
        .agg(
            F.max(type_rank.otherwise(len(WIDENING_TYPES) - 1)).alias("width"),
            count("*").alias("n_rows"),
            count_if(value != "").alias("n_present"),
        )
    )
    columns_df = headers_df.selectExpr(
        "*", "posexplode(column_names) AS (place, column_name)"
    )
    return columns_df.join(stats_df, ["file_path", "place"], "left").select(
        "file_path",
        (col("place") + 1).alias("column_pos"),
        "column_name",
        coalesce(get(lit(list(WIDENING_TYPES)), "width"), lit("string")).alias(
            "data_type"
        ),
        zeroifnull("n_rows").alias("n_rows"),
        zeroifnull("n_present").alias("n_present"),
        "column_names",
    )
