"""Class indexing, fold assignment and pixel extraction for labelled image files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.arrays import from_matrix
from riskloom.functions.bitmaps import (
    decode_bitmap,
    pack_pixels,
    resize,
    unpack_normalised_pixels,
)
from riskloom.operators.layout import join_lookup, spread
from riskloom.operators.ordering import with_row_number
from riskloom.operators.splitting import TRAIN, assign_ordered_folds

# File extensions treated as images in a class folder.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp")
INPUT_SIDE = 128

# Resized images are large, so Python workers return them in small batches.
_IMAGES_PER_BATCH = 128


def has_extension(extensions: Sequence[str]) -> Column:
    return col("file_path").rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def filter_class_folder_files(files_df: DataFrame) -> DataFrame:
    """Keep files under 'train/CLASS/' or 'test/CLASS/', adding ``split`` and ``class_name``."""
    parts = split("file_path", "/", 3)
    return files_df.where(col("file_path").rlike("^(?:train|test)/[^/]+/")).withColumns(
        {"split": get(parts, 0), "class_name": get(parts, 1)}
    )


def build_class_index(images_df: DataFrame) -> DataFrame:
    """Assign each training class a zero-based ``class_index`` in code-point order."""
    classes_df = images_df.where(col("split") == TRAIN).select("class_name").distinct()
    ranked_df = with_row_number(classes_df, ["class_name"], "class_no")
    return ranked_df.selectExpr("class_name", "int(class_no - 1) AS class_index")


def with_class_and_fold(
    images_df: DataFrame, classes_df: DataFrame, n_folds: int
) -> DataFrame:
    """Add ``class_index``, and for training images a ``fold`` of consecutive paths per class."""
    is_training = col("split") == TRAIN
    train_df = assign_ordered_folds(
        images_df.where(is_training), ["class_name"], n_folds, key="file_path"
    )
    combined_df = train_df.drop("class_pos").unionByName(
        images_df.where(~is_training), allowMissingColumns=True
    )
    return join_lookup(combined_df, classes_df, ["class_name"], "left")


def _map_bitmaps(
    files_df: DataFrame,
    map_fn: Callable[[np.ndarray], dict[str, Any]],
    columns_ddl: str,
) -> DataFrame:
    """Decode each '.bmp' file and return ``file_path`` with the columns produced by ``map_fn``.

    Decoding errors are reported in ``problem``.
    """
    schema = StructType.fromDDL(f"file_path string, problem string, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file_path: str, file_bytes: bytes | None) -> dict[str, Any]:
        try:
            pixels = decode_bitmap(file_bytes)
        except ValueError as error:
            return {"file_path": file_path, "problem": str(error)}
        return {"file_path": file_path, **map_fn(pixels)}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [decode_file(**row) for row in chunk], arrow_schema
                )

    bitmaps_df = files_df.where(has_extension(["bmp"])).select(
        "file_path", "file_bytes"
    )
    return spread(bitmaps_df, "file_path").mapInArrow(decode_batches, schema)


def resize_images(files_df: DataFrame, side: int = INPUT_SIDE) -> DataFrame:
    """Return each readable bitmap's original size, resized ``pixels`` and means for validation.

    ``pixels`` holds 3 x side x side bytes in channel, row, column order; :func:`normalise_pixels`
    converts it to classifier input in [0, 1]. The means use the same [0, 1] scale.
    """

    def resize_with_stats(pixels: np.ndarray) -> dict[str, Any]:
        resized = np.rint(resize(pixels, side))
        row_means = resized.mean(axis=2).astype(float) / 255
        return {
            "width": pixels.shape[2],
            "height": pixels.shape[1],
            "channel_means": pixels.mean(axis=(1, 2)) / 255,
            "resized_means": row_means.mean(axis=1),
            "top_means": row_means[:, : side // 2].mean(axis=1),
            "pixels": resized.astype(np.uint8).tobytes(),
        }

    columns_ddl = (
        "width int, height int, channel_means array<double>, resized_means array<double>, "
        "top_means array<double>, pixels binary"
    )
    return (
        _map_bitmaps(files_df, resize_with_stats, columns_ddl)
        .where("problem IS NULL")
        .drop("problem")
    )


def find_unreadable_bitmaps(files_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``problem`` for unreadable '.bmp' files. Only headers are checked."""
    checked_df = _map_bitmaps(
        files_df, lambda pixels: {"width": pixels.shape[2]}, "width int"
    )
    return checked_df.where("problem IS NOT NULL").drop("width")


def normalise_pixels(pixels: Column | str) -> Column:
    """Scale stored pixel bytes to floats in [0, 1]."""

    @arrow_udf("array<float>")
    def scale(batch: pa.Array) -> pa.Array:
        raw_pixels = np.array(
            [np.frombuffer(image.as_buffer(), np.uint8) for image in batch]
        )
        return from_matrix(raw_pixels / np.float32(255))

    return scale(pixels)


def pack_bitmap_pixels(files_df: DataFrame, side: int) -> DataFrame:
    """Return each readable bitmap's ``file_path`` and ``pixels``, packed for resizing to ``side``."""
    packed_df = _map_bitmaps(
        files_df, lambda pixels: {"pixels": pack_pixels(pixels, side)}, "pixels binary"
    )
    return packed_df.where("problem IS NULL").drop("problem")


def pack_decoded_pixels(decoded_df: DataFrame, side: int) -> DataFrame:
    """Return ``file_path`` and packed ``pixels`` from the ``image`` column of Spark's image source."""

    def to_rgb(image: pa.StructScalar) -> np.ndarray:
        height = image["height"].as_py()
        width = image["width"].as_py()
        raw_pixels = np.frombuffer(image["data"].as_buffer(), np.uint8).reshape(
            height, width, -1
        )
        # Spark stores images as greyscale, BGR or BGRA.
        return raw_pixels.transpose(2, 0, 1)[
            [0, 0, 0] if raw_pixels.shape[2] == 1 else [2, 1, 0]
        ]

    @arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        return pa.array(
            [pack_pixels(to_rgb(image), side) for image in batch], pa.binary()
        )

    return decoded_df.select("file_path", pack("image").alias("pixels"))


def extract_decoded_features(decoded_df: DataFrame, side: int) -> DataFrame:
    """Return ``file_path`` and the classifier's ``features``: resized pixels scaled to [0, 1]."""

    @arrow_udf("array<double>")
    def to_features(batch: pa.Array) -> pa.Array:
        return from_matrix(unpack_normalised_pixels(batch.to_pylist(), side))

    return pack_decoded_pixels(decoded_df, side).select(
        "file_path", to_features("pixels").alias("features")
    )
