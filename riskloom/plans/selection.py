"""Feature selection using a random forest's impurity-based importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.forests import UNLIMITED_DEPTH
from riskloom.models.selection import N_SELECTED, Selector, from_median_up
from riskloom.models.store import FEATURE_NAMES_FILE
from riskloom.operators.patients import filter_trainable, with_level_code
from riskloom.operators.small import create_local_df
from riskloom.schemas import FEATURES
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_table

__all__ = ["select_features_by_importance", "recursive_feature_elimination"]


def _build_selector(spark: SparkSession, tables_dir: str, max_depth: int) -> Selector:
    patients_df = with_level_code(
        filter_trainable(read_table(spark, tables_dir, "patients"))
    )
    return Selector.of(patients_df, FEATURES, max_depth)


def select_features_by_importance(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_depth: int = UNLIMITED_DEPTH,
) -> DataFrame:
    """Rank features with a single random forest and save those with at least median importance."""
    importances = _build_selector(spark, tables_dir, max_depth).importances(FEATURES)
    selected = from_median_up(importances)
    with Run(spark, output_dir) as run:
        run.write_json(FEATURE_NAMES_FILE, selected)
    ranked = enumerate(
        sorted(FEATURES, key=lambda name: (-importances[name], name)), start=1
    )
    return create_local_df(
        spark,
        [(name, importances[name], rank, name in selected) for rank, name in ranked],
        "feature_name string, importance double, importance_rank int, selected boolean",
    )


def recursive_feature_elimination(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    n_selected: int = N_SELECTED,
    max_depth: int = UNLIMITED_DEPTH,
) -> DataFrame:
    """Drop the least important feature and refit until ``n_selected`` remain, then save those.

    Selected features have ranking 1; features eliminated earlier have larger ranking values. Each
    feature's importance comes from the last forest trained with it.
    """
    selector = _build_selector(spark, tables_dir, max_depth)
    dropped = dict(selector.eliminate(n_selected))
    selected = selector.importances([name for name in FEATURES if name not in dropped])
    with Run(spark, output_dir) as run:
        run.write_json(FEATURE_NAMES_FILE, list(selected))
    rows = [(name, True, 1, importance) for name, importance in selected.items()]
    rows += [
        (name, False, rank, dropped[name])
        for rank, name in enumerate(reversed(dropped), 2)
    ]
    schema = "feature_name string, selected boolean, ranking int, importance double"
    return create_local_df(spark, rows, schema)
