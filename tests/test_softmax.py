from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from riskloom.functions.bitmaps import pack_pixels, resize, unpack_normalised_pixels
from riskloom.models.softmax import fit_per_fold
from riskloom.plans import images
from riskloom.session import get_shared_dir
from tests.awkward_tables import encode_bmp
from tests.support import write_tables

EXAMPLES_SCHEMA = "file_path string, fold int, true_class int, pixels binary"


def test_pixel_packing_is_lossless_for_small_and_large_images():
    rng = np.random.default_rng(0)
    originals = [
        rng.integers(0, 256, (3, *size), np.uint8)
        for size in [(3, 5), (4, 4), (30, 20)]
    ]
    packed = [pack_pixels(pixels, 4) for pixels in originals]
    expected = [resize(pixels, 4).astype(float).ravel() / 255 for pixels in originals]
    assert np.array_equal(unpack_normalised_pixels(packed, 4), expected)
    assert list(map(len, packed)) == [9 + 45, 9 + 48, 9 + 192]


def test_fold_model_matches_mllib_fit_on_training_folds(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(90) % 3
    folds = np.arange(90) % 2 + 1
    pixel_arrays = (rng.integers(0, 200, (3, 3, 3)) + 20 * label for label in labels)
    packed = [pack_pixels(pixels.astype(np.uint8), 2) for pixels in pixel_arrays]
    rows = list(zip(map(str, range(90)), folds.tolist(), labels.tolist(), packed))
    fold_model = fit_per_fold(spark.createDataFrame(rows, EXAMPLES_SCHEMA), 2, 0.02)[1]

    vectors = map(Vectors.dense, unpack_normalised_pixels(packed, 2)[folds != 1])
    train_rows = zip(labels[folds != 1].tolist(), vectors)
    estimator = LogisticRegression(family="multinomial", regParam=0.02, tol=1e-4)
    mllib_model = estimator.fit(
        spark.createDataFrame(list(train_rows), ["label", "features"]).coalesce(1)
    )
    assert fold_model.coefficients == pytest.approx(
        mllib_model.coefficientMatrix.toArray(), abs=1e-8
    )


def test_training_stores_images_at_original_resolution(spark, tmp_path):
    def list_part_files():
        return set(Path(urlparse(get_shared_dir(spark)).path).rglob("part-*"))

    rng = np.random.default_rng(2)
    files = [
        {
            "file_path": f"{split}/a/{n}.bmp",
            "file_bytes": encode_bmp(rng.integers(0, 256, (9, 9, 3))),
        }
        for split in ("train", "test")
        for n in range(200)
    ]
    tables = write_tables(tmp_path, image_files=files)
    existing_parts = list_part_files()
    rows = images.train_image_classifier(
        spark, tables, str(tmp_path / "output")
    ).collect()
    assert [row.probabilities for row in rows] == [[1.0]] * 200
    assert sum(
        path.stat().st_size for path in list_part_files() - existing_parts
    ) < 2_000 * len(files)
