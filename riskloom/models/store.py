"""Save and load the model artifacts required for scoring.

Model folder layout::

    feature_names.json   feature names in model input order
    scaler.json          feature means and standard deviations
    model_metrics.json   one entry per model, if the run compared several
    <name>.model.json    one file per saved classifier
    forests/<id>/        artifacts of each forest, shared by the classifiers that contain it
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.classifiers import (
    BoostedTrees,
    Calibrated,
    Classifier,
    Forest,
    Logistic,
    SoftVote,
)
from riskloom.models.large_forests import LargeForest, pack_tree, unpack_tree
from riskloom.operators.calibration import Isotonic, Sigmoid
from riskloom.operators.model_registry import (
    CALIBRATED_PREFIX,
    DEFAULT_THRESHOLD,
    FOLDER_PREFERENCE,
    PLAIN_PREFIX,
    served_models,
)
from riskloom.operators.requests import align_features
from riskloom.operators.scaling import Scaler
from riskloom.operators.small import collect_bounded, create_local_df
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import run_in_parallel
from riskloom.sources import files
from riskloom.sources.runs import collect_as_dicts, find_latest_run
from riskloom.sources.tables import read_with_schema

FEATURE_NAMES_FILE = "feature_names.json"
SCALER_FILE = "scaler.json"
METRICS_FILE = "model_metrics.json"
INTERCEPT = "intercept"

_MODEL_SUFFIX = ".model.json"
_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (Logistic, BoostedTrees, SoftVote, Calibrated, Sigmoid, Isotonic)
}


@dataclass(frozen=True)
class RiskModel:
    """A classifier bundled with its scaler, feature order and decision threshold."""

    model_type: str
    scaler: Scaler
    classifier: Classifier
    threshold: float = DEFAULT_THRESHOLD

    def __post_init__(self) -> None:
        if self.classifier.n_features != len(self.feature_names):
            raise ValueError(
                f"The model takes {self.classifier.n_features} features, "
                f"but these were saved with it: {', '.join(self.feature_names)}"
            )

    @property
    def feature_names(self) -> list[str]:
        return self.scaler.feature_names

    @property
    def importances(self) -> dict[str, float]:
        return dict(zip(self.feature_names, self.classifier.importances))

    def score(self, df: DataFrame, output_col: str = "model_probability") -> DataFrame:
        """Score rows of named features. Missing features default to 0 before scaling."""
        aligned_df = df.withColumn("features", align_features(df, self.feature_names))
        scaled_df = aligned_df.withColumn("features", self.scaler.apply())
        return self.classifier.score(scaled_df, output_col).drop("features")


class ModelFolder:
    """Reads and writes the artifacts of one training run (see the module docstring for the layout).

    Unless ``lenient`` is set, loading fails if the saved feature list differs from the features
    the model was fit on.
    """

    def __init__(self, spark: SparkSession, path: str, lenient: bool = False):
        self.spark = spark
        self.path = path
        self.lenient = lenient

    def save_scaler(self, scaler: Scaler) -> None:
        files.write_json(
            self.spark, f"{self.path}/{FEATURE_NAMES_FILE}", scaler.feature_names
        )
        files.write_json(self.spark, f"{self.path}/{SCALER_FILE}", asdict(scaler))

    def load_scaler(self) -> Scaler:
        scaler = Scaler(**files.read_json(self.spark, f"{self.path}/{SCALER_FILE}"))
        if (
            not self.lenient
            and (saved_features := self.listed_features()) != scaler.feature_names
        ):
            raise ValueError(
                f"The feature names in {self.path} are {saved_features}, "
                f"but the model was fit on {scaler.feature_names}"
            )
        return scaler

    def listed_features(self) -> list[str] | None:
        path = f"{self.path}/{FEATURE_NAMES_FILE}"
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def save_metrics(self, metrics_df: DataFrame) -> None:
        """Write the metrics as a JSON list, one entry per model, for the leaderboard and scoring."""
        renames = {"precision_score": "precision", "recall_score": "recall"}
        entries = collect_as_dicts(metrics_df.withColumnsRenamed(renames))
        files.write_json(self.spark, f"{self.path}/{METRICS_FILE}", entries)

    def forest_path(self, forest_id: str) -> str:
        return f"{self.path}/forests/{forest_id}"

    def save(self, classifiers: Mapping[str, Classifier]) -> None:
        writers = {}

        def serialise(obj: Any) -> Any:
            if isinstance(obj, Forest):
                writers[obj.model.uid] = obj.model.save
                return {"kind": "Forest", "id": obj.model.uid}
            if isinstance(obj, LargeForest):
                writers[obj.uid] = partial(self._save_large_forest, obj)
                return {"kind": "LargeForest", "id": obj.uid}
            if is_dataclass(obj):
                values = {
                    field.name: serialise(getattr(obj, field.name))
                    for field in fields(obj)
                }
                return {"kind": type(obj).__name__, **values}
            return [serialise(item) for item in obj] if isinstance(obj, list) else obj

        documents = {
            name: serialise(classifier) for name, classifier in classifiers.items()
        }
        unsaved = [
            uid
            for uid in writers
            if not files.exists(self.spark, self.forest_path(uid))
        ]
        run_in_parallel(
            self.spark, lambda uid: writers[uid](self.forest_path(uid)), unsaved
        )
        for name, document in documents.items():
            path = f"{self.path}/{name}{_MODEL_SUFFIX}"
            files.write_json(self.spark, path, document, indent=None)

    def _save_large_forest(self, forest: LargeForest, path: str) -> None:
        trunks = enumerate(map(pack_tree, forest.trunks))
        create_local_df(self.spark, trunks, "tree bigint, nodes binary").write.parquet(
            f"{path}/trunks"
        )
        if forest.branches is not None:
            forest.branches.write.parquet(f"{path}/branches")
        metadata = {
            "edges": [bin_edges.tolist() for bin_edges in forest.edges],
            "positive_weight": forest.positive_weight,
            "importances": forest.importances,
            "has_branches": forest.branches is not None,
        }
        files.write_json(self.spark, f"{path}/forest.json", metadata, indent=None)

    def _load_large_forest(self, uid: str) -> LargeForest:
        def read_table(name: str) -> DataFrame:
            return self.spark.read.parquet(
                files.find_first_existing(self.spark, [f"{path}/{name}"])
            )

        path = self.forest_path(uid)
        metadata = files.read_json(self.spark, f"{path}/forest.json")
        return LargeForest(
            edges=list(map(np.array, metadata["edges"])),
            positive_weight=metadata["positive_weight"],
            importances=metadata["importances"],
            trunks=[
                unpack_tree(nodes)
                for _, nodes in sorted(collect_bounded(read_table("trunks")))
            ],
            branches=read_table("branches") if metadata["has_branches"] else None,
            uid=uid,
        )

    def saved_names(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [
            name.removesuffix(_MODEL_SUFFIX)
            for name in names
            if name.endswith(_MODEL_SUFFIX)
        ]

    def load(self, saved_name: str) -> RiskModel:
        def deserialise(obj: Any) -> Any:
            if not isinstance(obj, dict):
                return (
                    [deserialise(item) for item in obj]
                    if isinstance(obj, list)
                    else obj
                )
            kind = obj.pop("kind")
            if kind == "Forest":
                model_path = files.find_first_existing(
                    self.spark, [self.forest_path(obj["id"])]
                )
                return Forest(RandomForestClassificationModel.load(model_path))
            if kind == "LargeForest":
                return self._load_large_forest(obj["id"])
            return _MODEL_CLASSES[kind](
                **{name: deserialise(value) for name, value in obj.items()}
            )

        document = files.read_json(
            self.spark, f"{self.path}/{saved_name}{_MODEL_SUFFIX}"
        )
        model_type = saved_name.removeprefix(PLAIN_PREFIX).removeprefix(
            CALIBRATED_PREFIX
        )
        return RiskModel(model_type, self.load_scaler(), deserialise(document))

    def load_best(self) -> RiskModel:
        """Load the top-ranked model and its threshold, or the only model if no metrics exist."""
        saved_names = self.saved_names()
        if len(saved_names) == 1 and not files.exists(
            self.spark, f"{self.path}/{METRICS_FILE}"
        ):
            return self.load(saved_names[0])
        metrics_json = files.read_text(self.spark, f"{self.path}/{METRICS_FILE}")
        folder_rows = [(0, FOLDER_PREFERENCE[0], metrics_json, saved_names)]
        best = served_models(
            create_local_df(self.spark, folder_rows, TABLE_SCHEMAS["model_folders"])
        ).first()
        if best.saved_name is None:
            raise FileNotFoundError(
                f"{self.path} holds no model that its metrics point to"
            )
        model = self.load(best.saved_name)
        threshold = best.threshold
        if isinstance(model.classifier, Calibrated):
            # The metrics come from the uncalibrated model, so calibrate the threshold as well.
            calibrated_threshold = model.classifier.calibrator.apply(lit(threshold))
            threshold = self.spark.range(1).select(calibrated_threshold).first()[0]
        return replace(model, model_type=best.model_type, threshold=threshold)


def load_coefficient_table(spark: SparkSession, path: str) -> RiskModel:
    """Load a logistic model from a table with one row per feature and one for the intercept."""
    rows = collect_bounded(
        read_with_schema(
            spark, files.find_first_existing(spark, [path]), "served_model"
        )
    )
    if not rows:
        raise ValueError(f"The model at {path} has no coefficients")
    intercept = next(
        (row.coefficient for row in rows if row.feature_name == INTERCEPT), 0.0
    )
    feature_rows = [row for row in rows if row.feature_name != INTERCEPT]
    feature_rows.sort(key=lambda row: (row.feature_pos, row.feature_name))
    scaler = Scaler(
        feature_names=[row.feature_name for row in feature_rows],
        means=[row.scaler_mean for row in feature_rows],
        deviations=[row.scaler_scale for row in feature_rows],
    )
    classifier = Logistic([row.coefficient for row in feature_rows], intercept)
    return RiskModel("logistic_regression", scaler, classifier)


def load_model(
    spark: SparkSession, path: str, threshold: float | None = None
) -> RiskModel:
    """Load the model at ``path``, optionally overriding its decision threshold.

    The path may be a coefficient table or a single ``.model.json`` file. It may also be a training
    job's output or one of its runs, in which case the best model is loaded, or a parent folder of
    several such outputs, which are tried in ``FOLDER_PREFERENCE`` order.
    """
    model = _load(spark, path)
    return model if threshold is None else replace(model, threshold=threshold)


def _load(spark: SparkSession, path: str) -> RiskModel:
    if path.endswith(_MODEL_SUFFIX):
        parent, _, file_name = files.qualify_path(spark, path).rpartition("/")
        return ModelFolder(spark, parent).load(file_name.removesuffix(_MODEL_SUFFIX))
    folder = find_folder(spark, path)
    return folder.load_best() if folder else load_coefficient_table(spark, path)


def find_folder(
    spark: SparkSession, path: str, lenient: bool = False
) -> ModelFolder | None:
    """Resolve ``path`` to a run folder containing saved models, or return None."""
    if not files.is_file(spark, path):
        for output_dir in (path, *(f"{path}/{name}" for name in FOLDER_PREFERENCE)):
            folder = ModelFolder(
                spark, find_latest_run(spark, output_dir) or output_dir, lenient
            )
            if folder.saved_names():
                return folder
    return None
