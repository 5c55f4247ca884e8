import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.bitmaps import decode_bitmap, resize
from riskloom.operators.images import extract_decoded_features
from riskloom.plans import images
from riskloom.sources.image_folders import read_decoded_images
from riskloom.sources.runs import read_latest
from tests.awkward_tables import encode_bmp
from tests.support import read_json, read_rows, write_tables


@settings(database=None, deadline=None)
@given(st.integers(1, 200), st.integers(1, 200), st.booleans())
def test_bitmaps_round_trip_and_resize_preserves_channel_means(height, width, top_down):
    pixels = np.random.default_rng([height, width]).integers(0, 256, (height, width, 3))
    decoded = decode_bitmap(encode_bmp(pixels, top_down))
    assert np.array_equal(decoded, pixels.transpose(2, 0, 1))
    resized = resize(decoded, 128)
    upper_half = np.repeat(decoded, 2, axis=1)[:, :height]
    assert resized.mean(axis=(1, 2)) == pytest.approx(
        decoded.mean(axis=(1, 2)), abs=0.01 * 255
    )
    midline_blur_tolerance = 255 / 4 / height + 1
    assert resized[:, :64].mean(axis=(1, 2)) == pytest.approx(
        upper_half.mean(axis=(1, 2)), abs=midline_blur_tolerance
    )


def test_resize_interpolates_linearly_between_pixel_centres():
    ramp = resize(np.array([[[0, 200]]] * 3, np.uint8), 4)
    assert ramp[0].tolist() == [[0, 50, 150, 200]] * 4


def test_unreadable_files_are_quarantined_with_a_reason(spark, tmp_path):
    # One valid image (red top half, blue bottom half) and several deliberately corrupted files.
    pixels = np.array([[[255, 0, 0]] * 5] * 8 + [[[0, 0, 255]] * 5] * 8)
    corrupt_files = {
        "the file is empty": None,
        "not a bitmap": b"plain text" * 9,
        "the header is cut off": encode_bmp(pixels)[:30],
        "pixel rows are cut off": encode_bmp(pixels)[:-4],
        "not an uncompressed 24-bit bitmap": encode_bmp(pixels, depth=32),
        "the bitmap has no pixels": encode_bmp(pixels[:0]),
    }
    files = [("flag.BMP", encode_bmp(pixels)), ("notes.txt", b"")]
    files += [(f"{reason}.bmp", content) for reason, content in corrupt_files.items()]
    tables_dir = write_tables(tmp_path, image_files=files)
    output_dir = str(tmp_path / "output")

    valid, *invalid = sorted(
        images.decode_resize_images(spark, tables_dir, output_dir).collect()
    )
    assert valid[:5] == ("flag.BMP", True, 5, 16, [0.5, 0.0, 0.5])
    assert valid.top_means == pytest.approx([1, 0, 0], abs=0.02)
    assert [row[1:] for row in invalid] == [(False, *[None] * 5)] * len(corrupt_files)
    reasons = dict(read_latest(spark, output_dir, "unreadable").collect())
    assert reasons == {f"{reason}.bmp": reason for reason in corrupt_files}
    (stored,) = images.read_resized_images(spark, output_dir).collect()
    assert np.reshape(stored.pixels, (3, 128, 128))[:, 0, 0].tolist() == [1, 0, 0]


def test_resize_preserves_channel_means_of_sample_images(spark, sample_tables):
    files = read_rows(sample_tables, "image_files")
    contents = {file["file_path"]: file["file_bytes"] for file in files}
    for row in (
        images.decode_resize_images(spark, sample_tables).filter("readable").collect()
    ):
        upper_half = np.repeat(decode_bitmap(contents[row.file_path]), 2, axis=1)[
            :, : row.height
        ]
        assert row.resized_means == pytest.approx(row.channel_means, abs=0.01)
        assert row.top_means == pytest.approx(
            upper_half.mean(axis=(1, 2)) / 255, abs=0.02
        )


def test_classifier_learns_sample_classes(spark, sample_tables, tmp_path):
    rows = images.train_image_classifier(spark, sample_tables, str(tmp_path)).collect()
    class_names = list(read_json(tmp_path, "run-000001/report.json")["classes"])
    assert class_names == sorted(class_names)
    assert np.mean([row.predicted_class == row.class_name for row in rows]) >= 0.65
    for row in rows:
        assert sum(row.probabilities) == pytest.approx(1)
        assert class_names[np.argmax(row.probabilities)] == row.predicted_class
    folds = sorted(read_latest(spark, str(tmp_path), "fold_metrics").collect())
    best = max(folds, key=lambda fold: fold.accuracy)
    assert {(row.best_fold, row.val_accuracy) for row in rows} == {
        (best.fold, best.accuracy)
    }
    assert (
        read_latest(spark, str(tmp_path), "test_report").count() == len(class_names) + 2
    )


def png(pixels: np.ndarray) -> bytes:
    def chunk(content: bytes) -> bytes:
        return struct.pack(
            f">I{len(content)}sI", len(content) - 4, content, zlib.crc32(content)
        )

    height, width, n_channels = pixels.shape
    header = struct.pack(">IIBB3x", width, height, 8, {3: 2, 4: 6}[n_channels])
    rows = zlib.compress(
        b"".join(b"\0" + row.tobytes() for row in pixels.astype(np.uint8))
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR" + header)
        + chunk(b"IDAT" + rows)
        + chunk(b"IEND")
    )


def test_png_and_bmp_produce_the_same_features(spark, tmp_path):
    pixels = np.random.default_rng(2).integers(0, 256, (9, 7, 4))
    files = {
        "train/é +/plain.png": png(pixels[:, :, :3]),
        "train/é +/with opacity.png": png(pixels),
        "test/é +/plain.bmp": encode_bmp(pixels[:, :, :3]),
    }
    for path, content in (files | {"test/é +/notes.png": b"plain text"}).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    decoded_df = read_decoded_images(spark, f"{tmp_path}/train", f"{tmp_path}/test")
    expected = resize(pixels[:, :, :3].transpose(2, 0, 1), 4).ravel() / 255
    features = dict(extract_decoded_features(decoded_df, 4).collect())
    assert features == dict.fromkeys(files, pytest.approx(expected))


def test_jpeg_decoding_preserves_colours(spark, tree):
    (tree / "orange.bmp").write_bytes(encode_bmp(np.tile([230, 120, 20], (16, 16, 1))))
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    original = image_io.read(java_file(f"{tree}/orange.bmp"))
    image_io.write(original, "jpeg", java_file(f"{tree}/test/Light/orange.jpg"))
    decoded_df = read_decoded_images(spark, f"{tree}/train", f"{tree}/test")
    features = dict(extract_decoded_features(decoded_df, 1).collect())[
        "test/Light/orange.jpg"
    ]
    assert np.multiply(features, 255) == pytest.approx([230, 120, 20], abs=3)


@pytest.fixture
def tree(tmp_path) -> Path:
    """Create image folders for two regular classes, a single-image class and a test-only class."""
    specs = {
        "train/dark spot": (20, 7),
        "train/Light": (220, 6),
        "train/zebra": (120, 1),
    }
    specs |= {
        "test/dark spot": (22, 2),
        "test/Light": (215, 2),
        "test/unheard of": (0, 1),
    }
    for folder, (intensity, count) in specs.items():
        (tmp_path / folder).mkdir(parents=True)
        for index in range(count):
            content = encode_bmp(np.full((4, 4, 3), intensity + index))
            (tmp_path / folder / f"{index}.bmp").write_bytes(content)
    return tmp_path


def test_indexes_image_directory_tree(spark, tree):
    rows = {
        row.file_path: row[1:]
        for row in images.index_image_tree(spark, str(tree)).collect()
    }
    assert len(rows) == 19
    assert rows["train/dark spot/2.bmp"] == ("train", "dark spot", 1, 102, 2)
    assert rows["test/unheard of/0.bmp"] == ("test", "unheard of", None, 102, None)


def test_training_on_image_folders_handles_rare_and_unseen_classes(spark, tree):
    rows = images.train_on_image_folders(
        spark, f"{tree}/train", f"{tree}/test"
    ).collect()
    assert {row.class_name: row.predicted_class for row in rows} == {
        "dark spot": "dark spot",
        "Light": "Light",
        "unheard of": "dark spot",
    }
    assert {len(row.probabilities) for row in rows} == {3}
