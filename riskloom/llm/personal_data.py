"""PII detection and masking using pattern-based identifiers and named entity recognition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, struct

from riskloom.llm.arrays import sizes_to_offsets, changes, scaled, span_hashes
from riskloom.llm.corpus import bounded_sample
from riskloom.llm.identifiers import Span, find_identifiers
from riskloom.llm.skip_chain import SkipChainCRF, Graph
from riskloom.llm.words import (
    DIGIT,
    UPPER,
    Words,
    iter_text_slices,
    map_texts,
    split_terms,
)

MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_CHARS = 10_000
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_TEMPLATE_VALUES, _N_TEMPLATES = 1_024, 11
_MIN_CUE_COUNT = 12
_BATCH_BYTES = 2**15


def _build_graph(terms: Words, cues: np.ndarray) -> Graph:
    """Build a CRF graph with term, context and separator features, and skip-edge groups."""
    first_class, rest_classes = terms.classes()
    length_buckets = np.minimum(np.frexp(terms.ends - terms.starts)[1], 6)
    shapes = 1 + (np.frexp(first_class)[1] * 16 + rest_classes) * 8 + length_buckets
    hashes = terms.hashes(fold_case=True)
    cue_ids = 1 + pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    text_indices = terms.text_numbers()
    text_starts = np.flatnonzero(changes(text_indices))

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[text_starts - 1] = 0
        return shifted

    separator_starts = np.maximum(lag(terms.ends), terms.offsets[text_indices])
    separators = scaled(
        span_hashes(terms.data, separator_starts, terms.starts), _TEMPLATE_VALUES
    )
    matches_neighbour = (hashes == lag(hashes)) | (hashes == lead(hashes))
    templates = [
        shapes,
        lag(shapes),
        lead(shapes),
        separators,
        lead(separators),
        matches_neighbour,
    ]
    templates += [lead(cue_ids), cue_ids]
    for _ in range(3):
        templates.append(lag(templates[-1]))
    features = np.stack(templates) + _TEMPLATE_VALUES * np.arange(_N_TEMPLATES)[:, None]

    # Skip edges link matching terms that contain an uppercase letter or a digit. Matching ignores
    # case and up to four trailing digits.
    candidates = np.flatnonzero((first_class | rest_classes) & (UPPER | DIGIT))
    starts = terms.starts[candidates]
    ends = terms.ends[candidates]
    for _ in range(4):
        ends = ends - (
            (terms.data[ends - 1] - np.uint8(48) < 10)
            & (first_class[candidates] != DIGIT)
        )
    groups = span_hashes(terms.data | 32, starts, ends) + text_indices[
        candidates
    ].astype(np.uint64)
    return Graph(features, text_starts, candidates, groups)


def _code_point_offsets(terms: Words) -> np.ndarray:
    """Return the number of code points before each byte."""
    return sizes_to_offsets(terms.data >> 6 != 0b10)


@dataclass(frozen=True)
class Tagger:
    """PII tagger backed by a skip-chain CRF.

    Label 0 means no entity and label ``n`` is ``kinds[n - 1]``. ``cues`` holds the cue word hashes.
    """

    kinds: tuple[str, ...]
    cues: np.ndarray
    field: SkipChainCRF

    def spans(self, text: Column | str = "text") -> Column:
        """Return all PII spans in the full text: ``kind``, ``start`` and ``end`` in code points.

        Identifiers are listed first and always kept, followed by entities that overlap no
        identifier. Both groups are sorted by kind and start. Null or empty text yields no spans.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            spans_by_text = [find_identifiers(text) for text in texts.to_pylist()]
            covered = [
                {pos for _, *span in spans for pos in range(*span)}
                for spans in spans_by_text
            ]
            for text_idx, (kind, start, end) in sorted(self.entities(texts)):
                if covered[text_idx].isdisjoint(range(start, end)):
                    spans_by_text[text_idx].append((kind, start, end))
            return pa.array(spans_by_text, _SPANS_ARROW_TYPE)

        return map_texts(find_spans, SPANS_SCHEMA, text, max_bytes=2**17)

    def entities(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each run of terms with the same entity label."""
        terms = split_terms(texts)
        labels = self.field.tag(_build_graph(terms, self.cues))
        text_indices = terms.text_numbers()
        char_offsets = _code_point_offsets(terms)
        has_gap = terms.starts - np.roll(terms.ends, 1) > 1
        is_run_start = changes(labels) | changes(text_indices) | has_gap
        first_terms, last_terms = (
            np.flatnonzero(is_boundary & (labels > 0))
            for is_boundary in (is_run_start, np.roll(is_run_start, -1))
        )
        for first, last in zip(first_terms, last_terms):
            span_offsets = char_offsets[[terms.starts[first], terms.ends[last]]]
            start, end = (
                span_offsets - char_offsets[terms.offsets[text_indices[first]]]
            ).tolist()
            yield int(text_indices[first]), (self.kinds[labels[first] - 1], start, end)


def fit_tagger(
    annotated_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_chars: int = MAX_TRAINING_CHARS,
) -> Tagger:
    """Train a tagger on a ``text`` column annotated with entity ``spans``.

    Samples up to ``max_training_rows`` distinct rows by hash, skipping texts longer than
    ``max_training_chars``. Null ``spans`` are treated as empty. If the sample has no spans, the
    tagger only detects identifiers.
    """
    eligible_df = annotated_df.filter(length("text").between(1, max_training_chars))
    distinct_df = eligible_df.select("text", col("spans").cast(SPANS_SCHEMA)).distinct()
    sample = bounded_sample(
        distinct_df, struct("text", "spans"), max_training_rows
    ).toArrow()
    texts = sample["text"].combine_chunks()
    spans_by_text = [
        [tuple(span.values()) for span in spans or ()]
        for spans in sample["spans"].to_pylist()
    ]
    kinds = tuple(sorted({kind for spans in spans_by_text for kind, _, _ in spans}))

    chunks = [
        (split_terms(texts[rows]), spans_by_text[rows])
        for rows in iter_text_slices(texts, _BATCH_BYTES)
    ]
    labelled_terms = [
        (terms, _spans_to_labels(terms, spans, kinds))
        for terms, spans in chunks
        if len(terms)
    ]
    cues = _select_cues(labelled_terms)
    batches = [(_build_graph(terms, cues), labels) for terms, labels in labelled_terms]
    return Tagger(
        kinds,
        cues,
        SkipChainCRF.fit(batches, _TEMPLATE_VALUES * _N_TEMPLATES, len(kinds) + 1),
    )


def _spans_to_labels(
    terms: Words, spans_by_text: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    char_offsets = _code_point_offsets(terms)
    labels = np.zeros(len(terms), np.intp)
    starts = char_offsets[terms.starts]
    for text_offset, spans in zip(char_offsets[terms.offsets], spans_by_text):
        for kind, *span in spans:
            labels[slice(*np.searchsorted(starts, text_offset + span))] = (
                1 + kinds.index(kind)
            )
    return labels


def _select_cues(labelled_terms: Sequence[tuple[Words, np.ndarray]]) -> np.ndarray:
    """Return hashes of the most frequent words seen in or near an entity at least half the time."""
    hashes = [np.empty(0, np.uint64)]
    is_near_entity = [np.empty(0, bool)]
    for terms, labels in labelled_terms:
        hashes.append(terms.hashes(fold_case=True))
        is_near_entity.append(
            sum(np.roll(labels, shift) for shift in (-1, 0, 1, 2)) > 0
        )
    vocab, vocab_indices, total_counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    near_counts = np.bincount(vocab_indices, np.concatenate(is_near_entity), len(vocab))
    candidates = np.flatnonzero(
        (near_counts >= _MIN_CUE_COUNT) & (2 * near_counts >= total_counts)
    )
    return vocab[
        candidates[
            np.argsort(-near_counts[candidates], kind="stable")[: _TEMPLATE_VALUES - 1]
        ]
    ]


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``<kind>``, merging overlapping spans. Null text stays null."""

    def mask_text(original: str | None, text_spans: list[dict] | None) -> str | None:
        if not (original and text_spans):
            return original
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [original[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    @arrow_udf("string")
    def mask_batch(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        return pa.array(
            list(map(mask_text, texts.to_pylist(), spans_by_text.to_pylist())),
            pa.string(),
        )

    return mask_batch(text, spans)
