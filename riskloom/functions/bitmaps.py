"""Image decoding and resizing helpers, called per batch inside Spark tasks."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import groupby

import numpy as np

# Signature, pixel data offset, info header size, width, height, bit depth, compression.
_HEADER = "<2s8xIIii2xHI"
_FILE_HEADER_BYTES, _INFO_HEADER_BYTES = 14, 40
# Packed image header: dtype code, height, width.
_PACKED_HEADER = "<cII"


def decode_bitmap(content: bytes | None) -> np.ndarray:
    """Decode an uncompressed 24-bit BMP to a uint8 RGB array (channel, row, column), top row first.

    Raises ``ValueError`` with the reason if the content is invalid or unsupported.
    """
    if not content:
        raise ValueError("the file is empty")
    if not content.startswith(b"BM"):
        raise ValueError("not a bitmap")
    if len(content) < _FILE_HEADER_BYTES + _INFO_HEADER_BYTES:
        raise ValueError("the header is cut off")
    _, offset, info_bytes, width, height, depth, compression = struct.unpack_from(
        _HEADER, content
    )
    if info_bytes < _INFO_HEADER_BYTES or offset < _FILE_HEADER_BYTES + info_bytes:
        raise ValueError("the header is of an unknown kind")
    if depth != 24 or compression != 0:
        raise ValueError("not an uncompressed 24-bit bitmap")
    if width <= 0 or height == 0:
        raise ValueError("the bitmap has no pixels")
    n_rows = abs(height)
    row_bytes = (3 * width + 3) // 4 * 4
    if len(content) < offset + n_rows * row_bytes:
        raise ValueError("pixel rows are cut off")
    rows = np.frombuffer(content, np.uint8, n_rows * row_bytes, offset).reshape(
        n_rows, row_bytes
    )
    top_down_rows = rows[::-1] if height > 0 else rows
    return (
        top_down_rows[:, : 3 * width].reshape(n_rows, width, 3).transpose(2, 0, 1)[::-1]
    )


def _interpolation_weights(n_source: int, n_target: int) -> np.ndarray:
    """Compute bilinear weights for one axis. Downsampling widens the kernel to cover all pixels."""
    stride = n_source / n_target
    centres = (np.arange(n_target) + 0.5) * stride - 0.5
    weights = np.maximum(
        1 - np.abs(np.arange(n_source) - centres[:, None]) / max(stride, 1), 0
    )
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


def resize(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize an image to ``size`` by ``size`` with the outer edges aligned. Values stay 0-255."""
    height, width = pixels.shape[-2:]
    values = pixels.astype(np.float32, order="C")
    return (
        _interpolation_weights(height, size)
        @ values
        @ _interpolation_weights(width, size).T
    )


def pack_pixels(pixels: np.ndarray, size: int) -> bytes:
    """Serialise the smaller of the original and resized image. Both give the same features."""
    if pixels.nbytes > 3 * size * size * np.float32().nbytes:
        pixels = resize(pixels, size)
    header = struct.pack(_PACKED_HEADER, pixels.dtype.char.encode(), *pixels.shape[1:])
    return header + pixels.tobytes()


def unpack_normalised_pixels(packed: Sequence[bytes], size: int) -> np.ndarray:
    """Return one row per packed image: resized, scaled to [0, 1] and flattened in CHW order."""
    header_bytes = struct.calcsize(_PACKED_HEADER)
    resized = []
    for header, group in groupby(packed, key=lambda image: image[:header_bytes]):
        dtype, *shape = struct.unpack(_PACKED_HEADER, header)
        values = np.frombuffer(
            b"".join(image[header_bytes:] for image in group), dtype.decode()
        )
        batch = values.reshape(-1, 3, *shape)
        resized.append(batch if shape == [size, size] else resize(batch, size))
    features = np.concatenate(resized, dtype=float).reshape(len(packed), -1)
    features /= 255
    return features
