"""Detect license notices: retrieve candidates with MinHash LSH, then verify them by exact shingle containment.

Shingles are three terms long (see :mod:`licentia.llm.words`), the length of the shortest notices. Texts
are scanned in sliding windows of 8 shingles with 50% overlap, and templates are split into segments of 5,
so any occurrence of a segment fits entirely in one window. This gives a lower bound on their Jaccard
similarity, which determines the segment's LSH parameters.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer
from xxhash import xxh3_64_intdigest

from licentia.llm.license_notices import NOTICES
from licentia.llm.words import normalize_terms, term_spans, text_or_empty

SHINGLE_TERMS = 3
# Templates are serialized with every task. Split a larger template library across several calls.
MAX_TEMPLATE_CHARS = 1_000_000
_STRIDE, _WINDOW, _SEGMENT = 4, 8, 5
_NUM_HASHES = 96
_SHINGLE_BATCH_SIZE = 1 << 16
_FILTER_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "containment": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row of ``doc_id``, ``start``, ``end``, ``license`` and ``containment`` per detected notice.

    A document without a notice produces one row with null match fields. Rows are scanned independently
    regardless of id, other columns are ignored, and empty input yields no rows. See :func:`find_license_matches`.
    """
    return docs.select(
        "doc_id",
        inline_outer(find_license_matches(text_or_empty(), templates, threshold)),
    )


def find_license_matches(
    text: Column,
    templates: Sequence[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-4,
) -> Column:
    """Return the notices in a non-null text of any length, in order. ``templates`` are (license, text) pairs.

    A passage matches if it contains at least a ``threshold`` fraction of a template's distinct shingles
    and is no longer than the template length divided by ``threshold``. If it preserves that fraction of
    any one segment within a window, it is missed with probability at most ``false_negative_rate``.
    Overlaps are resolved by highest containment, then longest template, then license name. Spans are
    end-exclusive code point offsets. Texts with fewer than three terms never match.
    """
    if (
        not 0 < threshold <= 1
        or sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"the threshold must be in (0, 1], and templates at most {MAX_TEMPLATE_CHARS} characters"
        )
    index = _TemplateIndex(templates, threshold, false_negative_rate)

    @arrow_udf(
        "array<struct<start: long, end: long, license: string, containment: double>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(index.scan(text.as_py() for text in texts)), pa.list_(_MATCH_TYPE)
        )

    return scan(text)


def choose_lsh_params(similarity: float, false_negative_rate: float) -> tuple[int, int]:
    """Return the (rows per band, bands) with the most rows that meets ``false_negative_rate`` at this similarity."""
    for rows in (3, 2, 1):
        bands = math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**rows))
        )
        if rows * bands <= _NUM_HASHES:
            return rows, bands
    raise ValueError(
        f"{_NUM_HASHES} hashes can't find a similarity of {similarity:.2f} so surely"
    )


class _Template(NamedTuple):
    license: str
    shingles: frozenset
    reach: int


class _TemplateIndex:
    """A sorted LSH index that maps the band keys of all template segments to their templates."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        threshold: float,
        false_negative_rate: float,
    ):
        self._threshold = threshold
        self._templates = []
        self._bands = Counter()
        self._multipliers = np.random.default_rng(0).integers(
            1 << 32, size=_NUM_HASHES, dtype=np.uint32
        ) | np.uint32(1)
        entries = set()
        for template_id, (license_name, template_text) in enumerate(templates):
            normalized = normalize_terms(template_text)
            if not len(hashes := _shingle_hashes(normalized)):
                raise ValueError(
                    f"a template of {license_name} has fewer than {SHINGLE_TERMS} terms"
                )
            self._templates.append(
                _Template(
                    license_name,
                    frozenset(_shingles(normalized)),
                    math.ceil(len(hashes) / threshold),
                )
            )
            for end in range(_SEGMENT, len(hashes) + _SEGMENT, _SEGMENT):
                segment = np.unique(hashes[:end][-_SEGMENT:])
                min_overlap = math.ceil(threshold * len(segment) - 1e-9)
                rows, bands = choose_lsh_params(
                    min_overlap / (_WINDOW + len(segment) - min_overlap),
                    false_negative_rate,
                )
                self._bands[rows] = max(self._bands[rows], bands)
                signature = self._signatures(_pad_to_strides(segment))
                entries.update(
                    (int(key[0]), template_id)
                    for key in _band_keys(signature, rows, bands)
                )
        self._keys, self._owners = (
            np.array(sorted(entries), np.uint32).reshape(-1, 2).T.copy()
        )

    def scan(self, texts: Iterable[str]) -> Iterator[list[tuple]]:
        """Yield the matches for each text. Short texts are batched so their windows are hashed together."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self._keys >> 32 - _FILTER_BITS] = True
        for batch in _iter_hashed_batches(texts):
            originals, normalized_texts, hashes = zip(*batch, strict=True)
            starts = np.cumsum([0, *map(len, hashes)])
            candidates = defaultdict(lambda: defaultdict(set))
            for position, template_id in self._collisions(
                np.concatenate(hashes), prefilter
            ):
                text_index = np.searchsorted(starts, position, side="right") - 1
                if position + _WINDOW <= starts[text_index + 1]:
                    candidates[text_index][template_id].add(
                        int(position - starts[text_index])
                    )
            for text_index, (original, normalized) in enumerate(
                zip(originals, normalized_texts, strict=True)
            ):
                yield (
                    self._verified(original, normalized, candidates[text_index])
                    if text_index in candidates
                    else []
                )

    def _signatures(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each window. A window spans two consecutive strides."""
        lanes = hashes.reshape(-1, _STRIDE).T.copy()
        stride_minima = np.array(
            [(lanes * multiplier).min(axis=0) for multiplier in self._multipliers]
        )
        return np.minimum(stride_minima[:, :-1], stride_minima[:, 1:])

    def _collisions(
        self, hashes: np.ndarray, prefilter: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (shingle offset, template id) for each window that shares a band key with a template."""
        for batch_start in range(0, len(hashes) - _STRIDE, _SHINGLE_BATCH_SIZE):
            signatures = self._signatures(
                hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE + _STRIDE]
            )
            for rows, bands in self._bands.items():
                keys = _band_keys(signatures, rows, bands).ravel()
                hit_indices = np.flatnonzero(prefilter.take(keys >> 32 - _FILTER_BITS))
                low, high = (
                    np.searchsorted(self._keys, keys[hit_indices], side)
                    for side in ("left", "right")
                )
                counts = high - low
                template_ids = self._owners[
                    np.arange(counts.sum())
                    + np.repeat(high - np.cumsum(counts), counts)
                ]
                positions = (
                    batch_start
                    + np.repeat(hit_indices % signatures.shape[1], counts) * _STRIDE
                )
                yield from set(
                    zip(positions.tolist(), template_ids.tolist(), strict=True)
                )

    def _verified(
        self, text: str, normalized: str, windows_by_template: dict[int, set[int]]
    ) -> list[tuple]:
        shingles, passages = _shingles(normalized), set()
        for template_id, windows in windows_by_template.items():
            license_name, template_shingles, max_length = self._templates[template_id]
            candidate_starts = {
                pos
                for window in windows
                for pos in range(max(window - max_length, 0), window + _WINDOW)
            }
            for start in (
                pos
                for pos in candidate_starts
                if pos < len(shingles) and shingles[pos] in template_shingles
            ):
                passage = shingles[start : start + max_length]
                matched_shingles = template_shingles.intersection(passage)
                if (
                    containment := len(matched_shingles) / len(template_shingles)
                ) >= self._threshold:
                    length = max(map(passage.index, matched_shingles)) + SHINGLE_TERMS
                    passages.add(
                        (
                            -containment,
                            -len(template_shingles),
                            license_name,
                            length,
                            start,
                        )
                    )

        matches = []
        covered_terms = set()
        spans = term_spans(text) if passages else []
        for neg_containment, _, license_name, length, start in sorted(passages):
            if covered_terms.isdisjoint(terms := range(start, start + length)):
                covered_terms.update(terms)
                matches.append(
                    (
                        spans[terms[0]][0],
                        spans[terms[-1]][1],
                        license_name,
                        -neg_containment,
                    )
                )
        return sorted(matches)


def _shingles(normalized: str) -> list[tuple[str, ...]]:
    terms = normalized.split()
    return list(zip(*(terms[shift:] for shift in range(SHINGLE_TERMS)), strict=False))


def _shingle_hashes(normalized: str) -> np.ndarray:
    term_hashes = np.fromiter(
        map(xxh3_64_intdigest, normalized.encode().split()), np.uint64
    )
    hashes = np.zeros(max(len(term_hashes) - SHINGLE_TERMS + 1, 0), np.uint64)
    for shift in range(SHINGLE_TERMS):
        hashes = (hashes ^ term_hashes[shift : shift + len(hashes)]) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _pad_to_strides(hashes: np.ndarray) -> np.ndarray:
    """Pad shingle hashes to a multiple of the stride, and to at least one window, by repeating the last hash."""
    return np.concatenate(
        [hashes, hashes[-1:].repeat(max(-len(hashes) % _STRIDE, _WINDOW - len(hashes)))]
    )


def _iter_hashed_batches(
    texts: Iterable[str],
) -> Iterator[list[tuple[str, str, np.ndarray]]]:
    """Yield batches of (text, normalized text, shingle hashes) in input order, sized for vectorized hashing."""
    batch, num_shingles = [], 0
    for text in texts:
        normalized = normalize_terms(text)
        batch.append(
            (text, normalized, hashes := _pad_to_strides(_shingle_hashes(normalized)))
        )
        num_shingles += len(hashes)
        if num_shingles >= _SHINGLE_BATCH_SIZE * 3 // 4:
            yield batch
            batch, num_shingles = [], 0
    if batch:
        yield batch


def _band_keys(signatures: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """Hash each band of ``rows`` MinHash values into one key per window."""
    keys = (np.arange(bands, dtype=np.uint32)[:, None] * 4 + rows) * np.uint32(
        0x85EBCA6B
    )
    for row in range(rows):
        keys = (keys ^ signatures[row : rows * bands : rows]) * np.uint32(0x9E3779B1)
    return keys
