"""Patient filters and numeric feature preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from riskloom.functions.arrays import elements
from riskloom.functions.clinical import encode_pressure_level
from riskloom.functions.numbers import is_finite
from riskloom.schemas import KEY, LABEL, MEASURES, PRESSURE_CODE

ENCODED_LEVEL = "bp_category_encoded"
NON_FEATURE_COLUMNS = (KEY, LABEL, "bp_category")
UNKNOWN_CODE = -1


def filter_labelled(patients_df: DataFrame) -> DataFrame:
    return patients_df.filter(col(LABEL).isin(0, 1))


def has_finite_measures() -> Column:
    return is_finite(*MEASURES)


def filter_finite_measures(patients_df: DataFrame) -> DataFrame:
    return patients_df.filter(has_finite_measures())


def filter_trainable(patients_df: DataFrame) -> DataFrame:
    """Keep labelled patients that can be used for training without imputation."""
    return filter_finite_measures(filter_labelled(patients_df))


def level_code(patients_df: DataFrame, unknown: int | None = None) -> Column:
    """The code of ``bp_category_encoded``. Some exports hold it as a number already."""
    if dict(patients_df.dtypes)[ENCODED_LEVEL] == "string":
        return encode_pressure_level(ENCODED_LEVEL, unknown)
    return coalesce(ENCODED_LEVEL, lit(unknown))


def with_level_code(
    patients_df: DataFrame, unknown: int | None = UNKNOWN_CODE
) -> DataFrame:
    return patients_df.withColumn(
        PRESSURE_CODE, level_code(patients_df, unknown).cast("double")
    )


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all columns except the key, label and ``bp_category`` display text, in schema order."""
    return [name for name in df.columns if name not in NON_FEATURE_COLUMNS]


def assemble_features(feature_names: Sequence[str]) -> Column:
    """Combine the given columns into a ``features`` array, storing their names in its metadata."""
    values = ", ".join(f"double(`{name}`)" for name in feature_names)
    return expr(f"array({values})").alias(
        "features", metadata={"feature_names": list(feature_names)}
    )


def unpack_features(df: DataFrame) -> DataFrame:
    """Expand an assembled ``features`` array back into named columns."""
    names = df.schema["features"].metadata["feature_names"]
    return df.withColumns(dict(zip(names, elements("features", len(names))))).drop(
        "features"
    )
