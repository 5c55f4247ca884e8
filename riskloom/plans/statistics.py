"""Overall, per-user, daily and dashboard statistics for the prediction log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    hour,
    inline,
    lit,
    struct,
    zeroifnull,
)

from riskloom.functions.clinical import (
    AGE_BANDS,
    RISK_LEVELS,
    UNKNOWN_PRESSURE,
    age_band,
)
from riskloom.functions.numbers import safe_divide
from riskloom.functions.text import format_long_date, format_percent
from riskloom.operators.prediction_log import (
    FACTOR_COUNTS,
    FACTOR_FIELDS,
    OUTCOME_COUNTS,
    OUTCOME_FIELDS,
    build_count_aggs,
    filter_known_users,
    probability_sum,
    build_sum_aggs,
    with_logged_fields,
)
from riskloom.operators.small import (
    collect_bounded,
    count_by,
    materialise_locally,
    create_local_df,
)
from riskloom.sources.runs import Run, collect_as_dicts, resolve_output_dir, read_latest
from riskloom.sources.tables import read_with_schema, read_table, table_path

__all__ = [
    "summarise_log",
    "prediction_statistics",
    "admin_dashboard_series",
    "statistics_per_user",
    "merge_delivery",
    "daily_statistics_refresh",
]

AGE_COLUMNS = dict(
    zip(
        AGE_BANDS,
        ("age_under_30", "age_30_40", "age_41_50", "age_51_60", "age_over_60"),
    )
)

_DAILY_SUM_COLUMNS = (
    "total",
    "n_users",
    "positive",
    "n_low",
    "n_moderate",
    "n_high",
    "probability_sum",
)
_DAILY_SCHEMA = (
    "created_on date, total bigint, n_users bigint, positive bigint, n_low bigint, "
    "n_moderate bigint, n_high bigint, probability_sum double"
)
_RUNS_BY_DAY_SCHEMA = "created_on date, run string"
_MERGED_KEYS_SCHEMA = "prediction_id string, user_id string, created_on date"


def _aggregate_overall_statistics(
    log_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Aggregate all metrics into one row in a single scan, grouping only by BP category."""
    result_fields = [*OUTCOME_FIELDS, "bp_category"]
    patient_fields = [*FACTOR_FIELDS, "age_years"]
    parsed_df = with_logged_fields(log_df, result_fields, patient_fields)
    levels = {level: level.lower() for level in RISK_LEVELS}
    per_category_df = (
        filter_known_users(parsed_df, accounts_df)
        .withColumn("band", age_band(col("age_years")))
        .groupBy(coalesce("bp_category", lit(UNKNOWN_PRESSURE)).alias("category"))
        .agg(
            F.max("created_at").alias("latest"),
            *build_count_aggs(OUTCOME_COUNTS | FACTOR_COUNTS),
            *build_count_aggs(
                {name: f"band = '{band}'" for band, name in AGE_COLUMNS.items()}
            ),
            probability_sum(),
            *(
                probability_sum(f"sum_{levels[x]}", f"risk_level = '{x}'")
                for x in RISK_LEVELS
            ),
        )
    )
    categories = expr(
        "sort_array(collect_list(struct(category, total AS n))) AS bp_categories"
    )
    sum_aggs = build_sum_aggs(per_category_df.drop("category", "latest").columns)
    return per_category_df.agg(
        categories, F.max("latest").alias("last_prediction_at"), *sum_aggs
    ).select(
        "total",
        "positive",
        expr("total - positive AS negative"),
        safe_divide(100 * col("positive"), "total").alias("positive_pct"),
        *(f"n_{level}" for level in levels.values()),
        "bp_categories",
        *AGE_COLUMNS.values(),
        *FACTOR_COUNTS,
        safe_divide("probability_sum", "total").alias("avg_probability"),
        *(
            safe_divide(f"sum_{level}", f"n_{level}").alias(f"avg_{level}")
            for level in levels.values()
        ),
        "last_prediction_at",
    )


def _to_nested_report(metrics: dict) -> dict:
    return {
        "total_predictions": metrics["total"],
        "positive_predictions": metrics["positive"],
        "negative_predictions": metrics["negative"],
        "positive_percentage": metrics["positive_pct"],
        "risk_level_distribution": {
            level: metrics[f"n_{level.lower()}"] for level in RISK_LEVELS
        },
        "bp_category_distribution": {
            row["category"]: row["n"] for row in metrics["bp_categories"]
        },
        "age_distribution": {band: metrics[name] for band, name in AGE_COLUMNS.items()},
        "risk_factors": {name: metrics[name] for name in FACTOR_COUNTS},
        "average_probability": {
            "overall": metrics["avg_probability"],
            **{level: metrics[f"avg_{level.lower()}"] for level in RISK_LEVELS},
        },
        "last_prediction_date": metrics["last_prediction_at"],
    }


def summarise_log(
    spark: SparkSession,
    log_path: str,
    accounts_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute summary statistics over the predictions of all registered users.

    Returns one row with totals, risk levels, blood pressure categories, age bands, risk factors and
    mean probabilities, and writes the same metrics as nested JSON to ``statistics.json``.
    """
    log_df = read_with_schema(spark, log_path, "predictions")
    accounts_df = read_with_schema(spark, accounts_path, "app_users")
    metrics_df = materialise_locally(_aggregate_overall_statistics(log_df, accounts_df))
    with Run(spark, output_dir) as run:
        run.write_json(
            "statistics.json", _to_nested_report(*collect_as_dicts(metrics_df))
        )
    return metrics_df


def prediction_statistics(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`summarise_log` on the tables in ``tables_dir``."""
    paths = (table_path(tables_dir, name) for name in ("predictions", "app_users"))
    return summarise_log(spark, *paths, output_dir)


def admin_dashboard_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return formatted admin dashboard values: cards, mean probabilities and risk factors."""

    def format_pct_of_total(name: str) -> Column:
        return format_percent(safe_divide(100 * col(name), "total"), 1)

    def format_probability(name: str) -> Column:
        return format_percent(100 * col(name), 1)

    panels = {
        "card": {
            "Total Predictions": col("total"),
            "Positive Predictions": format_pct_of_total("positive"),
            "Negative Predictions": format_pct_of_total("negative"),
            "Average Probability": format_probability("avg_probability"),
            "Last Prediction": format_long_date(col("last_prediction_at")),
        },
        "probability": {
            level: format_probability(f"avg_{level.lower()}") for level in RISK_LEVELS
        },
        "risk_factor": {
            name.replace("_", " ").title(): col(name) for name in FACTOR_COUNTS
        },
    }
    row_structs = (
        struct(lit(panel), lit(label), value.cast("string").alias("shown"))
        for panel, items in panels.items()
        for label, value in items.items()
    )
    tables = (
        read_table(spark, tables_dir, name) for name in ("predictions", "app_users")
    )
    return _aggregate_overall_statistics(*tables).select(
        inline(array(*row_structs)).alias("panel", "label", "shown")
    )


def statistics_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return summary metrics for every account, including those with no predictions.

    The log is aggregated to one row per user before the join, so very active users cannot skew it.
    """
    count_conditions = OUTCOME_COUNTS | {
        x: FACTOR_COUNTS[x] for x in ("high_bp", "overweight", "smoking")
    }
    log_df = read_table(spark, tables_dir, "predictions")
    per_user_df = (
        with_logged_fields(log_df, OUTCOME_FIELDS, ["ap_hi", "ap_lo", "bmi", "smoke"])
        .groupBy("user_id")
        .agg(
            *build_count_aggs(count_conditions),
            probability_sum(),
            F.max("created_at").alias("last_prediction_at"),
        )
    )
    return (
        read_table(spark, tables_dir, "app_users")
        .join(per_user_df, "user_id", "left")
        .select(
            "user_id",
            "username",
            *(zeroifnull(name).alias(name) for name in count_conditions),
            safe_divide("probability_sum", "total").alias("avg_probability"),
            "last_prediction_at",
        )
    )


def merge_delivery(
    spark: SparkSession, delivery_path: str, accounts_path: str, output_dir: str
) -> DataFrame:
    """Incrementally merge a batch of log rows into the daily statistics table.

    Late-arriving rows update their event date. Previously merged rows are skipped, so the merge is
    idempotent and batches may overlap.
    """
    batch_df = read_with_schema(spark, delivery_path, "predictions")
    return _merge_daily_statistics(
        batch_df, read_with_schema(spark, accounts_path, "app_users"), output_dir
    )


def daily_statistics_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily table from the full log in two batches: rows before noon, then the rest."""
    output_dir = resolve_output_dir(spark, output_dir)
    log_df, accounts_df = (
        read_table(spark, tables_dir, name) for name in ("predictions", "app_users")
    )
    is_morning = coalesce(hour("created_at") < 12, lit(False))
    _merge_daily_statistics(log_df.filter(is_morning), accounts_df, output_dir)
    return _merge_daily_statistics(log_df.filter(~is_morning), accounts_df, output_dir)


def _merge_daily_statistics(
    batch_df: DataFrame, accounts_df: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a batch, publishing its new rows and the updated daily table in the same run.

    Counts and sums are additive. Previously merged rows are read only for the batch's dates, to
    detect duplicate predictions and users who were already counted.
    """
    spark = batch_df.sparkSession
    batch_df = batch_df.withColumn("created_on", col("created_at").cast("date"))
    days = list(count_by(batch_df, "created_on"))
    run_index_df = read_latest(spark, output_dir, "runs_by_day", _RUNS_BY_DAY_SCHEMA)
    existing_df = _read_merged_rows(run_index_df, output_dir, days)
    parsed_df = with_logged_fields(batch_df, OUTCOME_FIELDS).drop("created_at")
    new_df = filter_known_users(parsed_df, accounts_df).join(
        existing_df, "prediction_id", "left_anti"
    )
    with Run(spark, output_dir) as run:
        run.report(days=list(map(_format_day, days)))
        new_index_df = create_local_df(
            spark, [(day, run.name) for day in days], _RUNS_BY_DAY_SCHEMA
        )
        run.write("runs_by_day", run_index_df.union(new_index_df).hint("rebalance"))
        clustered_df = new_df.hint("rebalance", "created_on").sortWithinPartitions(
            "created_on"
        )
        daily_df = (
            read_latest(spark, output_dir, "daily", _DAILY_SCHEMA)
            .unionByName(
                _compute_daily_increments(
                    run.write("merged_rows", clustered_df), existing_df
                )
            )
            .groupBy("created_on")
            .agg(*build_sum_aggs(_DAILY_SUM_COLUMNS))
            .withColumn("avg_probability", safe_divide("probability_sum", "total"))
        )
        return run.write("daily", daily_df).drop("probability_sum")


def _format_day(day: date | None) -> str:
    return day.isoformat() if day else "undated"


def _read_merged_rows(
    run_index_df: DataFrame, output_dir: str, days: Sequence[date | None]
) -> DataFrame:
    """Read previously merged rows for ``days``, skipping runs that only cover other dates."""
    spark = run_index_df.sparkSession
    date_filter = col("created_on").isin([day for day in days if day])
    if None in days:
        date_filter |= col("created_on").isNull()
    runs = collect_bounded(run_index_df.filter(date_filter).select("run").distinct())
    if not runs:
        return create_local_df(spark, [], _MERGED_KEYS_SCHEMA)
    paths = (f"{output_dir}/{name}/merged_rows" for (name,) in runs)
    return spark.read.schema(_MERGED_KEYS_SCHEMA).parquet(*paths).filter(date_filter)


def _compute_daily_increments(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Aggregate new rows by day and user, counting each user in ``n_users`` only once per day."""
    user_daily_df = new_df.groupBy("created_on", "user_id").agg(
        *build_count_aggs(OUTCOME_COUNTS), probability_sum()
    )
    # A struct key makes the join null-safe, so null dates match each other.
    join_key = struct("created_on", "user_id").alias("visit")
    counted_df = existing_df.select(join_key, lit(True).alias("counted")).distinct()
    return (
        user_daily_df.select("*", join_key)
        .join(counted_df, "visit", "left")
        .withColumn("n_users", col("counted").isNull().cast("bigint"))
        .select("created_on", *_DAILY_SUM_COLUMNS)
    )
