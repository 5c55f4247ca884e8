"""DuckDB reference queries for the preparation jobs."""

from riskloom.plans.scoring_sql import VALID_REQUESTS
from riskloom.plans.shared_sql import (
    HAS_FINITE_MEASURES,
    IS_TRAINABLE,
    code,
    expand_template,
)
from riskloom.schemas import PATIENT_TYPES

_LEVEL_CODE_EXPR = code("bp_category_encoded")


def _most_frequent_code_sql(table_name: str) -> str:
    return f"""(SELECT {_LEVEL_CODE_EXPR} AS c FROM {table_name} WHERE c IS NOT NULL
        GROUP BY c ORDER BY count(*) DESC, c LIMIT 1)"""


COMPLETE_CASES = f"""
WITH complete AS (
    SELECT * FROM patients
    WHERE {expand_template("@ IS NOT NULL", PATIENT_TYPES, " AND ")} AND NOT isnan(weight) AND NOT isnan(bmi))
SELECT id, {expand_template("@::DOUBLE AS @")},
    coalesce({_LEVEL_CODE_EXPR}, {_most_frequent_code_sql("complete")})::DOUBLE AS bp_category_numeric, cardio
FROM complete"""

LEVEL_CODES = f"""
SELECT id, c AS code_or_null, coalesce(c, -1) AS code_or_minus_one, coalesce(c, 0) AS code_or_zero,
    coalesce(c, {_most_frequent_code_sql("patients")}) AS code_or_mode,
    coalesce(c % 4, 0) AS code_four_levels
FROM (SELECT id, {_LEVEL_CODE_EXPR} AS c FROM patients)"""

_IMPUTE_TEMPLATE = (
    "if(isfinite(@), @, median(@::DOUBLE) FILTER (isfinite(@)) OVER ()) AS new_@"
)

MEDIAN_FILLED = f"""
SELECT id, {expand_template("new_@ AS @")}, cardio,
    {expand_template("(new_@ IS NOT NULL AND isfinite(@) IS NOT TRUE)::INT", separator=" + ")} AS n_filled
FROM (SELECT *, {expand_template(_IMPUTE_TEMPLATE)} FROM patients)"""

FEATURE_VECTORS = f"""
SELECT id, [{expand_template("@::DOUBLE")}, coalesce({_LEVEL_CODE_EXPR}, -1)] AS features, cardio
FROM patients WHERE {HAS_FINITE_MEASURES}"""


def _z_scores_sql(stddev_func: str) -> str:
    return expand_template(
        f"coalesce((@ - avg(@) OVER ()) / nullif({stddev_func}(@) OVER (), 0), 0)"
    )


Z_SCORES = f"""
SELECT id, [{_z_scores_sql("stddev_samp")}] AS z_sample, [{_z_scores_sql("stddev_pop")}] AS z_population
FROM patients WHERE {HAS_FINITE_MEASURES}"""

_STANDARDISE_TEMPLATE = """(coalesce(request.@, 0) - (SELECT coalesce(avg(@), 0) FROM training))
    / (SELECT coalesce(nullif(stddev_pop(@), 0), 1) FROM training)"""

SCALED_REQUESTS = f"""
WITH training AS (SELECT * FROM patients WHERE {IS_TRAINABLE})
SELECT request_id, [{expand_template(_STANDARDISE_TEMPLATE)}] AS scaled FROM {VALID_REQUESTS} request"""
