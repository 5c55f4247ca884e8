"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riskloom.llm.arrays import changes, rolling_hashes, sliding_minima
from riskloom.llm.words import map_texts

# A fingerprint is a packed sequence of these records, sorted by position.
FINGERPRINT_DTYPE = np.dtype([("hash", "<u4"), ("position", "<u4")])

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Winnowing:
    """Selects the minimum of every ``window`` consecutive hashes of ``gram`` code points.

    Ties resolve to the rightmost hash. A common substring of at least ``guarantee`` code points
    always produces a matching hash, and one shorter than ``gram`` never does. A text shorter than
    a window or a k-gram has one hash; a null or empty text has none.
    """

    gram: int = 17
    window: int = 48

    @property
    def guarantee(self) -> int:
        return self.gram + self.window - 1

    def marks(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes = rolling_hashes(code_points, min(self.gram, max(len(code_points), 1)))
        # High 32 bits: the hash. Low 32 bits: the inverted position, so ties pick the rightmost.
        keys = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
        minima = sliding_minima(keys, min(self.window, len(keys)))
        selected = minima[changes(minima)]
        records = np.empty(len(selected), FINGERPRINT_DTYPE)
        records["hash"], records["position"] = (
            selected >> 32,
            ~selected & _LOW_32_BITS_MASK,
        )
        return records

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the full text's binary fingerprint. Equal texts have equal fingerprints."""

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.marks(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )

        return map_texts(compute_fingerprints, "binary", text)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""

    def compute_jaccard(left: np.ndarray, right: np.ndarray) -> float:
        left = set(left["hash"].tolist())
        right = set(right["hash"].tolist())
        n_shared = len(left & right)
        return n_shared / (len(left) + len(right) - n_shared) if left or right else 1.0

    return _compare_fingerprints(
        compute_jaccard, "double", pa.float64(), left_col, right_col
    )


def fingerprint_matches(left_col: Column | str, right_col: Column | str) -> Column:
    """Pair each left ``position`` of a shared hash with its first position in the right text."""

    def find_matches(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        first_positions = dict(right[::-1].tolist())
        return [
            (pos, first_positions[key])
            for key, pos in left.tolist()
            if key in first_positions
        ]

    arrow_type = pa.list_(
        pa.struct({"position": pa.int64(), "other_position": pa.int64()})
    )
    result_type = "array<struct<position: bigint, other_position: bigint>>"
    return _compare_fingerprints(
        find_matches, result_type, arrow_type, left_col, right_col
    )


def _compare_fingerprints(
    compare_fn, result_type: str, arrow_type: pa.DataType, *fingerprints
) -> Column:
    def decode(fingerprint: pa.Scalar) -> np.ndarray:
        return np.frombuffer(fingerprint.as_py() or b"", FINGERPRINT_DTYPE)

    @arrow_udf(result_type)
    def compare_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [compare_fn(decode(a), decode(b)) for a, b in zip(left, right)], arrow_type
        )

    return compare_pairs(*fingerprints)
