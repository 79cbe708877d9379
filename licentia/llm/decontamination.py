"""Detect benchmark contamination with approximate string matching based on the pigeonhole principle.

Texts are compared term by term (see :mod:`licentia.llm.words`), so case, punctuation and whitespace are
ignored. An item that allows k edits is split into k + 1 segments, so any passage within k edits of it
contains at least one segment exactly. An Aho-Corasick automaton finds all segments in one pass over a
document, and Myers' bit-parallel algorithm computes the edit distance around each hit. Candidates
missing more than k of the item's terms are pruned first, which is typical of hits on boilerplate
shared by many items. There are no false negatives or false positives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, size, sort_array

from licentia.llm.words import normalize_terms, term_spans, text_or_empty

_MATCH_FIELDS = ("distance", "item_id", "start", "end")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
)


def find_benchmark_matches(
    benchmark: DataFrame,
    text_col: str = "text",
    error_rate: float = 0.2,
    block_chars: int = 2_000_000,
) -> Column:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in a text of any length, sorted by edit distance.

    An item of n terms matches a passage within ``floor(error_rate * n)`` term insertions, deletions
    or substitutions. Each match has the minimum ``distance``, the ``item_id``, and the ``start`` and
    ``end`` (exclusive) code point offsets of the first passage at that distance.

    The items are broadcast in blocks of about ``block_chars`` characters, and a task keeps one
    block's automaton in memory at a time. Documents are never shuffled.

    Null or empty text has no matches, and an item with no terms never matches. Duplicate benchmark
    rows count once, identical items with different IDs are all reported, and a null ``item_id`` is
    reported as null. An empty benchmark yields empty arrays. Other columns of either table are ignored.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), "text").filter(
        col("text").isNotNull()
    )
    sc = benchmark.sparkSession.sparkContext
    blocks: list[Broadcast] = [
        sc.broadcast(block)
        for block in _batch_benchmark_items(items.toLocalIterator(), block_chars)
    ]

    @arrow_udf(_MATCHES_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        matches_by_doc = [set() for _ in range(len(texts))]
        padded_texts = [f" {normalize_terms(doc.as_py())} " for doc in texts]
        for block in blocks:
            index = _PieceIndex(block.value, error_rate)
            for matches, padded_text in zip(matches_by_doc, padded_texts, strict=True):
                matches.update(index.matches(padded_text))
        resolved = [
            _resolve_char_spans(matches, doc)
            for matches, doc in zip(matches_by_doc, texts, strict=True)
        ]
        return pa.array(
            resolved,
            pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS])),
        )

    return sort_array(search(text_or_empty(text_col)))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return one row of ``doc_id``, ``item_id``, ``distance``, ``start`` and ``end`` per item found in a document.

    Uncontaminated documents produce no rows. Rows are searched independently, so duplicate rows produce
    duplicate matches and null IDs stay null. See :func:`find_benchmark_matches`.
    """
    matches_df = docs.select(
        "doc_id", inline(find_benchmark_matches(benchmark, error_rate=error_rate))
    )
    return matches_df.select("doc_id", "item_id", "distance", "start", "end")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the rest unchanged. See :func:`find_benchmark_matches`."""
    return docs.filter(
        size(find_benchmark_matches(benchmark, error_rate=error_rate)) == 0
    )


def find_best_match_end(
    pattern: Sequence[str], terms: Iterable[str]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``terms``, and the end of the first such span.

    Uses Myers' algorithm, which encodes one column of the edit distance matrix as two bit vectors of
    positive and negative vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas,
    and ``d0`` marks the zero diagonal deltas.
    """
    term_masks = defaultdict(int)
    for row, term in enumerate(pattern):
        term_masks[term] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, term in enumerate(terms, 1):
        eq = term_masks.get(term, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & last_row_mask:
            distance += 1
        elif hn & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return best


def _batch_benchmark_items(
    items: Iterable[tuple[int, str]], block_chars: int
) -> Iterator[dict[str, set[int]]]:
    """Yield blocks mapping normalized text to item IDs, flushing at ``block_chars``. Skip items with no terms."""
    block, char_count = {}, 0
    for item_id, text in items:
        if normalized_text := normalize_terms(text):
            block.setdefault(normalized_text, set()).add(item_id)
            char_count += len(normalized_text)
            if char_count >= block_chars:
                yield block
                block, char_count = {}, 0
    if block:
        yield block


class _PieceIndex:
    """Aho-Corasick index that maps each segment to the items containing it and its end offset in each."""

    def __init__(self, items: Mapping[str, set[int]], error_rate: float):
        self._items = []
        postings_by_segment = defaultdict(list)
        for item_index, (normalized_text, item_ids) in enumerate(items.items()):
            terms = normalized_text.split(" ")
            max_edits = int(error_rate * len(terms) + 1e-9)
            self._items.append((item_ids, terms, frozenset(terms), max_edits))
            for start, end in pairwise(
                len(terms) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                postings_by_segment[f" {' '.join(terms[start:end])} "].append(
                    (item_index, end)
                )
        self._automaton = Automaton()
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def matches(self, padded_text: str) -> Iterator[tuple[int, ...]]:
        """Yield the distance, item ID, and first and last term index of each match in space-padded normalized text."""
        terms = None
        for item_index, starts in self._likely_starts(padded_text).items():
            item_ids, pattern, unique_terms, max_edits = self._items[item_index]
            terms = terms or padded_text.split()
            candidates = []
            for lo, hi in _merge_candidate_ranges(
                starts, max_edits, len(pattern) + max_edits
            ):
                if (
                    len(unique_terms.intersection(passage := terms[lo:hi]))
                    >= len(unique_terms) - max_edits
                ):
                    distance, end = find_best_match_end(pattern, passage)
                    candidates.append((distance, lo + end, lo))
            distance, end, lo = min(candidates, default=(max_edits + 1, 0, 0))
            if distance <= max_edits:
                _, length = find_best_match_end(pattern[::-1], reversed(terms[lo:end]))
                yield from (
                    (distance, item_id, end - length, end - 1) for item_id in item_ids
                )

    def _likely_starts(self, padded_text: str) -> dict[int, set[int]]:
        """Map each item with a segment hit to the term offsets at which it would start, assuming no edits."""
        starts = defaultdict(set)
        char_offset = 0
        term_count = 0
        for hit_end, postings in self._automaton.iter(padded_text):
            term_count += padded_text.count(" ", char_offset, hit_end)
            char_offset = hit_end
            for item_index, segment_end in postings:
                starts[item_index].add(term_count - segment_end)
        return starts


def _resolve_char_spans(
    matches: set[tuple[int, ...]], text: pa.Scalar
) -> list[tuple[int, ...]]:
    """Convert each match's first and last term index to character offsets in the original text."""
    spans = term_spans(text.as_py()) if matches else []
    return [
        (distance, item_id, spans[first][0], spans[last][1])
        for distance, item_id, first, last in matches
    ]


def _merge_candidate_ranges(
    starts: Iterable[int], before: int, after: int
) -> list[list[int]]:
    """Build a range around each of ``starts`` and merge overlapping ones, so that no term is verified twice."""
    ranges = []
    for start in sorted(starts):
        if ranges and start - before <= ranges[-1][1]:
            ranges[-1][1] = start + after
        else:
            ranges.append([max(start - before, 0), start + after])
    return ranges
