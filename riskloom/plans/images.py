"""Indexing, preprocessing and training jobs for the skin image classifier."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    get,
    length,
    lit,
    zeroifnull,
)

from riskloom.functions.arrays import array_argmax
from riskloom.models.softmax import Softmax, fit_per_fold
from riskloom.operators import images, multiclass, roc
from riskloom.operators.small import collect_bounded, materialise_locally
from riskloom.operators.splitting import TEST, TRAIN
from riskloom.session import checkpoint_df, materialise_as_table
from riskloom.sources.image_folders import list_image_files, read_decoded_images
from riskloom.sources.runs import Run, read_latest
from riskloom.sources.tables import read_table

__all__ = [
    "index_image_folders",
    "index_image_tree",
    "decode_resize_images",
    "train_image_classifier",
    "train_on_image_folders",
]

N_FOLDS = 5
FEATURE_SIDE = 32
REGULARISATION = 0.02


def index_image_folders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each image a class (its folder), class index (by sorted name) and validation fold.

    Writes the index and the class list. File contents are not validated.
    """
    files = read_table(spark, tables_dir, "image_files")
    n_bytes = zeroifnull(length("file_bytes")).cast("bigint").alias("n_bytes")
    return _write_image_index(files.select("file_path", n_bytes), output_dir)


def index_image_tree(
    spark: SparkSession, root: str, output_dir: str | None = None
) -> DataFrame:
    """Index the files under ``root/train`` and ``root/test``; see :func:`index_image_folders`."""
    return _write_image_index(
        list_image_files(spark, f"{root}/{TRAIN}", f"{root}/{TEST}"), output_dir
    )


def _write_image_index(files: DataFrame, output_dir: str | None) -> DataFrame:
    image_files = files.filter(images.has_extension(images.IMAGE_EXTENSIONS))
    labelled = checkpoint_df(images.filter_class_folder_files(image_files))
    with Run(files.sparkSession, output_dir) as run:
        classes = run.write("classes", images.build_class_index(labelled))
        index = images.with_class_and_fold(labelled, classes, N_FOLDS)
        columns = ("file_path", "split", "class_name", "class_index", "n_bytes", "fold")
        return run.write("index", index.select(*columns))


def decode_resize_images(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each bitmap resized to the classifier's input size and quarantine unreadable files.

    Returns each file's original size and its channel means before and after resizing.
    Use :func:`read_resized_images` to load the pixels.
    """
    files = read_table(spark, tables_dir, "image_files")
    tables = {
        "images": images.resize_images(files),
        "unreadable": images.find_unreadable_bitmaps(files),
    }
    with Run(spark, output_dir) as run:
        resized, unreadable = run.write_all(tables).values()
    stat_columns = ("width", "height", "channel_means", "resized_means", "top_means")
    return resized.select(
        "file_path", lit(True).alias("readable"), *stat_columns
    ).unionByName(
        unreadable.select("file_path", lit(False).alias("readable")),
        allowMissingColumns=True,
    )


def read_resized_images(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``file_path`` and ``pixels`` (3 x 128 x 128 values in CHW order, scaled to [0, 1])."""
    resized = read_latest(spark, output_dir, "images")
    return resized.select(
        "file_path", images.normalise_pixels("pixels").alias("pixels")
    )


def train_image_classifier(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    side: int = FEATURE_SIDE,
) -> DataFrame:
    """Train one classifier per fold and classify the test images with the best one.

    The classifier is a softmax regression on images resized to ``side`` x ``side`` pixels. Writes
    each fold's metrics and confusion matrix, the selected model, and the test report, confusion
    matrix and ROC curves.
    """
    files = images.filter_class_folder_files(
        read_table(spark, tables_dir, "image_files")
    )
    return _train(images.pack_bitmap_pixels(files, side), side, output_dir)


def train_on_image_folders(
    spark: SparkSession,
    train_dir: str,
    test_dir: str,
    output_dir: str | None = None,
    side: int = FEATURE_SIDE,
) -> DataFrame:
    """Train on per-class folders of JPEG, PNG or BMP files; see :func:`train_image_classifier`."""
    decoded = read_decoded_images(spark, train_dir, test_dir)
    return _train(images.pack_decoded_pixels(decoded, side), side, output_dir)


def _train(packed_images: DataFrame, side: int, output_dir: str | None) -> DataFrame:
    spark = packed_images.sparkSession
    labelled = materialise_as_table(images.filter_class_folder_files(packed_images))
    classes = materialise_locally(images.build_class_index(labelled))
    labels = [
        row.class_name
        for row in sorted(classes.collect(), key=lambda row: row.class_index)
    ]
    indexed = images.with_class_and_fold(labelled, classes, N_FOLDS)
    examples = materialise_as_table(
        indexed.withColumnRenamed("class_index", "true_class")
    )
    train_df = examples.filter(col("split") == TRAIN)

    with Run(spark, output_dir) as run:
        run.report(
            classes={label: index for index, label in enumerate(labels)}, side=side
        )
        models = fit_per_fold(train_df, side, REGULARISATION)
        best = _write_fold_results(run, train_df, models, side, len(labels))
        run.report(best_fold=best.fold, val_accuracy=best.accuracy)

        model = Softmax.from_table(
            run.write("model", models[best.fold].as_table(spark))
        )
        predictions = _classify(
            examples.filter(col("split") == TEST), model, side, len(labels)
        )
        predictions = run.write(
            "test_predictions", predictions.withColumn("fold", lit(best.fold))
        )
        write_test_evaluation(
            run, predictions.filter("true_class IS NOT NULL"), len(labels)
        )
    return predictions.select(
        "file_path",
        "class_name",
        get(lit(labels), "predicted_class").alias("predicted_class"),
        "probabilities",
        col("fold").alias("best_fold"),
        lit(best.accuracy).alias("val_accuracy"),
    )


def _classify(
    examples: DataFrame, model: Softmax, side: int, n_classes: int
) -> DataFrame:
    # A model only covers classes up to the highest index in its training folds; zero-pad the rest.
    padding = array_repeat(lit(0.0), n_classes - len(model.intercepts))
    return examples.select(
        *examples.drop("pixels").columns,
        concat(model.probabilities(side), padding).alias("probabilities"),
    ).withColumn("predicted_class", array_argmax("probabilities"))


def _write_fold_results(
    run: Run,
    train_df: DataFrame,
    models: Mapping[int, Softmax],
    side: int,
    n_classes: int,
) -> Row:
    """Write validation results; return the most accurate fold's metrics (lowest fold on ties)."""
    val_predictions = (
        _classify(train_df.filter(col("fold") == fold), model, side, n_classes)
        for fold, model in models.items()
    )
    cells = materialise_locally(
        multiclass.count_confusion_cells(
            reduce(DataFrame.union, val_predictions), ["fold"]
        )
    )
    written = run.write_all(
        {
            "fold_metrics": multiclass.weighted_metrics(cells, ["fold"]),
            "fold_confusion_matrices": multiclass.confusion_matrix(
                cells, ["fold"], n_classes
            ),
        }
    )
    return max(
        collect_bounded(written["fold_metrics"]),
        key=lambda row: (row.accuracy, -row.fold),
    )


def write_test_evaluation(
    run: Run, predictions: DataFrame, n_classes: int
) -> DataFrame:
    """Write a fold's test report, confusion matrix, ROC curves and AUCs; return the report."""
    by_fold = ["fold"]
    by_class = ["fold", "class_index"]
    cells = materialise_locally(multiclass.count_confusion_cells(predictions, by_fold))
    matrix = multiclass.confusion_matrix(cells, by_fold, n_classes)
    scores = multiclass.one_vs_rest_scores(predictions, by_fold)
    tables = {
        "test_report": multiclass.classification_report(matrix, by_fold),
        "test_confusion_matrix": matrix,
        "test_roc_curves": roc.roc_points(scores, by_class),
        "test_aucs": roc.exact_auc(scores, by_class),
    }
    return run.write_all(tables)["test_report"]
