"""Model registry jobs that report on past training runs from their metrics files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    size,
    when,
)

from riskloom.functions.text import display_name
from riskloom.models.store import find_folder, load_model
from riskloom.operators.csv_records import extract_headers
from riskloom.operators.layout import filter_without_pushdown
from riskloom.operators.model_registry import (
    METRICS,
    parse_metrics_entries,
    served_models,
)
from riskloom.operators.ordering import is_first
from riskloom.operators.patients import NON_FEATURE_COLUMNS
from riskloom.operators.scaling import Scaler
from riskloom.operators.small import collect_bounded, create_local_df
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_table, table_path

__all__ = [
    "resolve_served_model",
    "model_leaderboard",
    "model_metric_comparison",
    "describe_model",
    "model_info_report",
]

log = logging.getLogger(__name__)

FOLDER_KEYS = ["run_id", "folder_name"]
COMPARED_MODELS = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "weighted_boosting",
    "ensemble",
)


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_metrics_entries(
        read_table(spark, tables_dir, "model_folders").drop("saved_names")
    )


def resolve_served_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the saved model and threshold that scoring would load for each training run.

    Runs without a loadable model are written to the rejected output of ``served_models``.
    """
    served = served_models(read_table(spark, tables_dir, "model_folders"))
    with Run(spark, output_dir) as run:
        has_model = col("saved_name").isNotNull()
        loadable, rejected = run.write_routed("served_models", served, has_model)
        run.report(runs_without_model=rejected.count())
    return loadable.union(rejected)


def model_leaderboard(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all metrics file entries with display names, flagging the best AUC in each folder.

    Ties are broken in favour of the later entry. Unreadable files are reported in the rejected
    output of ``leaderboard``.
    """
    is_reportable = expr("model_name IS NOT NULL OR unreadable")
    entries = filter_without_pushdown(_entries(spark, tables_dir), is_reportable)
    is_best = (
        is_first([desc("auc"), desc("list_pos")], FOLDER_KEYS) & col("auc").isNotNull()
    )
    leaderboard = entries.select(
        *FOLDER_KEYS,
        "list_pos",
        "model_name",
        display_name("model_name").alias("display_name"),
        "accuracy",
        col("precision").alias("precision_score"),
        col("recall").alias("recall_score"),
        "f1",
        "auc",
        "optimal_threshold",
        "training_time",
        "best_params",
        is_best.alias("is_best"),
    )
    with Run(spark, output_dir) as run:
        valid, unreadable = run.write_routed(
            "leaderboard", leaderboard, col("model_name").isNotNull()
        )
        run.report(unreadable_files=unreadable.count())
    return valid


def model_metric_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot each folder's metrics for the comparison chart: a row per metric, a column per model.

    Each model's values come from its first entry, whether calibrated or not.
    """
    entries = filter_without_pushdown(
        _entries(spark, tables_dir), col("model_name").isNotNull()
    )

    def get_first_metrics(model_name: str) -> Column:
        matches_model = col("model_name").isin(model_name, f"{model_name}_calibrated")
        return min_by(array(*METRICS), when(matches_model, col("list_pos"))).alias(
            model_name
        )

    return (
        entries.groupBy(*FOLDER_KEYS)
        .agg(*map(get_first_metrics, COMPARED_MODELS))
        .select("*", posexplode(lit(list(METRICS))).alias("place", "metric"))
        .select(
            *FOLDER_KEYS,
            "metric",
            *(get(name, "place").alias(name) for name in COMPARED_MODELS),
        )
    )


def describe_model(spark: SparkSession, model_path: str) -> DataFrame:
    """Return the type, threshold, features and importances of the model that scoring would load."""
    model = load_model(spark, model_path)
    importances = model.importances
    return create_local_df(
        spark,
        [
            (model.model_type, model.threshold, name, importances.get(name))
            for name in model.feature_names
        ],
        "model_type string, threshold double, feature_name string, importance double",
    )


def model_info_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Describe the served model and report feature mismatches between it and each input file.

    ``model_path`` may point to a training job's output instead of the ``served_model`` table. If
    that output has a feature list, the list is compared instead of the file headers. Mismatches are
    logged and reported but do not fail the job. Writes ``model_info.json``, including feature
    importances for tree models.
    """
    model_path = model_path or table_path(tables_dir, "served_model")
    folder = find_folder(spark, model_path, lenient=True)
    model = folder.load_best() if folder else load_model(spark, model_path)
    listed_features = folder and folder.listed_features()
    model_info = {
        "model_type": model.model_type,
        "optimal_threshold": model.threshold,
        "has_scaler": not folder
        or model.scaler != Scaler.identity(model.feature_names),
    }

    def to_string_array(values: Sequence[str]) -> Column:
        return lit(list(values)).cast("array<string>")

    def exclude_names(names: Column, excluded: Column) -> Column:
        return F.filter(names, lambda name: ~array_contains(excluded, name))

    model_features = to_string_array(model.feature_names)
    header_features = exclude_names(
        col("column_names"), to_string_array(NON_FEATURE_COLUMNS)
    )
    input_features = (
        header_features if listed_features is None else to_string_array(listed_features)
    )
    mismatch_cols = {
        "missing_in_model": exclude_names(input_features, model_features),
        "missing_in_columns": exclude_names(model_features, input_features),
    }
    per_file = extract_headers(
        read_table(spark, tables_dir, "patient_csv_lines")
    ).select(
        "file_path",
        *(lit(value).alias(name) for name, value in model_info.items()),
        model_features.alias("model_features"),
        size(input_features).alias("feature_count"),
        input_features.alias("features"),
        *(missing.alias(side) for side, missing in mismatch_cols.items()),
    )
    with Run(spark, output_dir) as run:
        report = run.write("files", per_file)
        model_info |= {
            "feature_count": len(model.feature_names),
            "features": model.feature_names,
        }
        if model.importances:
            model_info["feature_importance"] = model.importances
        run.write_json("model_info.json", model_info)
        unpivoted = report.unpivot([], list(mismatch_cols), "side", "names")
        mismatches = unpivoted.select("side", explode("names")).distinct()
        for side, name in sorted(collect_bounded(mismatches)):
            log.warning("The feature %r is %s", name, side.replace("_", " "))
    return report
