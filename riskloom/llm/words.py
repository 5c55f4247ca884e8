"""Vectorised word splitting for Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from riskloom.llm.arrays import (
    changes,
    from_blobs,
    concat_ranges,
    release_memory,
    span_hashes,
    to_blobs,
)

SLICE_BYTES = 2**19

# Long words use BLAKE2b, since polynomial hashes have known collisions on very long strings.
_LONG_WORD_BYTES = 128
_WORDS_PER_CHUNK = 2**15
_LARGE_BATCH_BYTES = 2**22

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(
    byte > 127 or bytes([byte]).isalnum() or byte == 95 for byte in range(256)
)
# UTF-8 (lead byte, length) pairs for Latin-1 symbols, general punctuation and symbols, and emoji.
_UTF8_SYMBOL_LEAD_BYTES = ((0xC2, 2), (0xE2, 3), (0xF0, 4))

LOWER, UPPER, DIGIT, OTHER = 1, 2, 4, 8
_CLASSES = bytes(
    (
        LOWER
        if byte > 127 or char.islower()
        else UPPER if char.isupper() else DIGIT if char.isdigit() else OTHER
    )
    for byte, char in enumerate(map(chr, range(256)))
)


@dataclass(frozen=True)
class Words:
    """Word spans in a shared byte buffer, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``offsets[t]`` and contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash per word. ``fold_case`` lowercases ASCII letters first."""
        data = (
            np.frombuffer(self.data.tobytes().lower(), np.uint8)
            if fold_case
            else self.data
        )
        hashes = np.empty(len(self), np.uint64)
        for chunk_start in range(0, len(self), _WORDS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_CHUNK)
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            offset = self.starts[chunk_start]
            hashes[chunk] = span_hashes(
                data[offset : ends[-1]], starts - offset, ends - offset
            )
        for index in np.flatnonzero(self.ends - self.starts >= _LONG_WORD_BYTES):
            digest = hashlib.blake2b(
                data[self.starts[index] : self.ends[index]], digest_size=8
            )
            hashes[index] = int.from_bytes(digest.digest())
        return hashes

    def spellings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_blobs(self.data, boundaries).take(np.arange(0, 2 * len(self), 2))

    def classes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class of each word's first byte and the bitwise OR of the rest."""
        classes = np.frombuffer(self.data.tobytes().translate(_CLASSES), np.uint8)
        boundaries = np.column_stack([self.starts + 1, self.ends]).ravel()
        tail_classes = np.bitwise_or.reduceat(classes, boundaries)[::2] * (
            self.ends - self.starts > 1
        )
        return classes[self.starts].astype(np.int64), tail_classes.astype(np.int64)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace."""
    return _split(texts, _IS_WORD_BYTE, ())


def split_terms(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into runs of letters, digits and underscores, dropping punctuation."""
    return _split(texts, _IS_TERM_BYTE, _UTF8_SYMBOL_LEAD_BYTES)


def _split(
    texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes, symbol_lead_bytes: tuple
) -> Words:
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    data, offsets = from_blobs(terminated_texts, np.uint8)
    is_word_byte = np.frombuffer(bytearray(data).translate(word_byte_table), bool)
    for lead_byte, length in symbol_lead_bytes:
        symbol_starts = np.flatnonzero(data == lead_byte)
        is_word_byte.put(symbol_starts[:, None] + np.arange(length), False, mode="clip")
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` to bound task memory. Texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [*np.flatnonzero(changes(ends // max_bytes)).tolist(), len(texts)]
    yield from (slice(*pair) for pair in pairwise(boundaries))
    if ends[-1:].sum() > _LARGE_BATCH_BYTES:
        release_memory()


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts in an Arrow UDF, treating null as empty."""

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[text_slice])
                for text_slice in iter_text_slices(texts, max_bytes)
            ]
        )

    return apply_to_slices(coalesce(text, lit("")))
