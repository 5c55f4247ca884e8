"""Parse the metrics files of training runs and select the model that each run serves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    min_by,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from riskloom.operators.documents import (
    JsonFieldType,
    with_json_elements,
    with_json_fields,
)
from riskloom.operators.layout import spread

DEFAULT_THRESHOLD = 0.5
METRICS = ("accuracy", "precision", "recall", "f1", "auc")

# Folders and artifact names to search for a run's models, in order of preference.
FOLDER_PREFERENCE = ("models_improved", "models_3_colabs", "models")
CALIBRATED_PREFIX = "calibrated_model_"
PLAIN_PREFIX = "best_model_"
SAVED_ENSEMBLE = "ensemble_model"
FALLBACK_MODELS = (
    "weighted_boosting",
    "random_forest",
    "gradient_boosting",
    "logistic_regression",
    "ensemble",
)

_ENTRY_FIELDS = {
    "model_name": JsonFieldType.TEXT,
    **dict.fromkeys(
        (*METRICS, "optimal_threshold", "training_time"), JsonFieldType.NUMBER
    ),
    "best_params": JsonFieldType.OBJECT,
}


def parse_metrics_entries(folders_df: DataFrame) -> DataFrame:
    """Explode each ``metrics_json`` array into rows with ``list_pos`` and typed fields.

    A folder without elements keeps one row of nulls. ``unreadable`` is true if it has a metrics
    file that isn't a JSON array. An element is only a valid entry if it has a ``model_name``.
    """
    parsed_df = with_json_elements(
        spread(folders_df, "run_id", "folder_name"), "metrics_json", "elements"
    )
    exploded_df = parsed_df.select(
        *(name for name in folders_df.columns if name != "metrics_json"),
        expr("metrics_json IS NOT NULL AND elements IS NULL AS unreadable"),
        posexplode_outer("elements").alias("list_pos", "element"),
    )
    entries_df = exploded_df.withColumns(
        {"list_pos": col("list_pos") + 1, "entry": to_json("element")}
    )
    return with_json_fields(entries_df, "entry", _ENTRY_FIELDS).drop("element", "entry")


def _model_load_candidates(model_name: Column) -> Column:
    """Return a model's candidate artifacts and their model types, in order of preference."""

    def make_candidate(saved_name: Column, model_type: Column) -> Column:
        return struct(saved_name.alias("saved_name"), model_type.alias("model_type"))

    def make_variants(name: Column) -> list[Column]:
        return [
            make_candidate(concat(lit(p), name), name)
            for p in (CALIBRATED_PREFIX, PLAIN_PREFIX)
        ]

    fallbacks = (
        variant for name in FALLBACK_MODELS for variant in make_variants(lit(name))
    )
    return array(
        *make_variants(model_name),
        make_candidate(lit(SAVED_ENSEMBLE), model_name),
        *fallbacks,
    )


def served_models(folders_df: DataFrame) -> DataFrame:
    """Return the folder, model type, artifact, AUC and threshold each run initially scores with.

    The highest-priority folder with a metrics file is selected, even if that file is unusable. Its
    best entry is the one with the highest AUC, with ties going to the first.
    """
    has_metrics = (
        col("folder_name").isin(*FOLDER_PREFERENCE) & col("metrics_json").isNotNull()
    )
    preference = array_position(lit(list(FOLDER_PREFERENCE)), col("folder_name"))
    folder = struct("folder_name", "metrics_json", "saved_names")
    selected_folders_df = (
        folders_df.groupBy("run_id")
        .agg(min_by(folder, when(has_metrics, preference)).alias("folder"))
        .select("run_id", "folder.*")
    )
    ranking_key = (
        "if(model_name IS NOT NULL AND auc IS NOT NULL, struct(auc, -list_pos), NULL)"
    )
    best_df = (
        parse_metrics_entries(selected_folders_df)
        .groupBy("run_id", "folder_name", "saved_names")
        .agg(
            expr(
                f"max_by(struct(model_name, auc, optimal_threshold), {ranking_key}) AS best"
            )
        )
    )
    has_best = col("best").isNotNull()
    loadable = F.filter(
        _model_load_candidates(col("best.model_name")),
        lambda candidate: array_contains("saved_names", candidate["saved_name"]),
    )
    threshold = coalesce("best.optimal_threshold", lit(DEFAULT_THRESHOLD))
    return best_df.withColumn("loaded", when(has_best, get(loadable, 0))).select(
        "run_id",
        "folder_name",
        coalesce("loaded.model_type", "best.model_name").alias("model_type"),
        "loaded.saved_name",
        "best.auc",
        when(has_best, threshold).alias("threshold"),
    )
