"""Text tokenization with a pretrained tokenizer file."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.arrays import sizes_to_offsets, from_blobs, to_blobs
from riskloom.llm.words import iter_text_slices, map_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

ENCODE_BYTES = 3 * 2**20

_MAX_CACHE_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**17
_WORDS_PER_LINE = 256


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition that is serialized with tasks, so executors don't need the file.

    ``version`` combines the file name and a content hash. ``token_bytes`` holds each token's byte
    length if the tokenizer is byte-level and encodes words independently. In that case, each
    distinct word is encoded only once.
    """

    version: str
    definition: str
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, path: str | None = None) -> Encoder:
        """Load a ``tokenizers`` file, by default the byte-level one in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        version = f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        return cls(version, definition, _token_bytes(json.loads(definition)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian uint32 ids, without truncation or special tokens."""
        if self.token_bytes is None:
            return to_blobs(*_encode_each(self._memory.tokenizer, texts))
        data, offsets = from_blobs(texts, np.uint8)
        is_boundary = _token_boundary_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_blobs(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_blobs(
            self._memory.ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return to_blobs(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def count(self, text: Column | str = "text") -> Column:
        """Return the number of tokens in each text, or 0 for null."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pc.divide(pc.binary_length(self.encode(texts)), ID_TYPE.itemsize)

        return map_texts(count_tokens, "bigint", text, ENCODE_BYTES)

    @cached_property
    def _memory(self) -> _CachingTokenizer:
        return _CachingTokenizer(self.definition, self.token_bytes)


class _CachingTokenizer:
    """A per-task tokenizer that caches token ids for the first few megabytes of distinct words."""

    def __init__(self, definition: str, token_bytes: np.ndarray | None):
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.token_bytes = token_bytes
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = self.ids = pa.array([], pa.binary())

    def ids_of(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self.ids, self._encode(new_words)])
        if self.words.nbytes < _MAX_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode words, joining them into lines to avoid a slow tokenizer call per word.

        Words are only joined where doing so leaves their token ids unchanged.
        """
        data, offsets = from_blobs(words, np.uint8)
        is_line_boundary = ~_token_boundary_mask(data)[offsets]
        is_line_boundary[::_WORDS_PER_LINE] = True
        ids, _ = _encode_each(
            self.tokenizer, to_blobs(data, offsets[is_line_boundary]).cast(pa.string())
        )
        return to_blobs(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
        )


def _token_bytes(definition: dict) -> np.ndarray | None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    encodes_words_independently = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not encodes_words_independently:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible ASCII character or a two-byte letter."""
    follows_visible = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    follows_visible[1:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = follows_visible & (data[1:] == 0x20)
    return mask


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        np.array(encoding.ids, ID_TYPE)
        for text_slice in iter_text_slices(texts, _BYTES_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[text_slice].to_pylist(), add_special_tokens=False
        )
    ]
    return np.concatenate([np.empty(0, ID_TYPE), *ids_per_text]), sizes_to_offsets(
        list(map(len, ids_per_text))
    )
