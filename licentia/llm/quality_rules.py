"""Rule-based quality checks stored as a ledger of failure bitmasks, using only DataFrame operations.

Texts are read once, by :func:`write_ledger`. Policies and ablations use the stored bitmasks, so
evaluating another policy only scans one integer column.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    length,
    lit,
    posexplode,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from licentia.llm.words import WORD_PATTERN, count_matches, text_or_empty, split_words

WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position is its bit index in stored ledgers: add new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "many_digits": "100 * n_digits > 25 * word_chars",
    "few_sentences": "100 * (n_sentence_ends + 1) < n_words",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


class QualityPolicy(NamedTuple):
    """A policy that keeps documents failing no ``fatal`` rules and at most ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=rule_mask(["too_short", "repeated_windows"]))
PROSE_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal | rule_mask(["many_symbols", "shouting"]),
    minor=rule_mask(
        ["repeated_lines", "short_words", "long_words", "many_digits", "few_sentences"]
    ),
    tolerated=1,
)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failure_bits`` to a new ``path`` and return the stored ledger.

    Null or empty text has all-zero metrics and fails ``too_short``. Each input row produces one output
    row, regardless of id. Other columns are ignored, and empty input produces an empty ledger.
    No shuffle is needed, and a text of n words takes O(n log n) time.
    """
    bits = (
        shiftleft(expr(condition).cast("long"), bit)
        for bit, condition in enumerate(RULES.values())
    )
    ledger = _compute_quality_metrics(docs).withColumn(
        "failure_bits", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(ledger: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute the effect of removing each ``rule`` from a policy. An empty ledger produces no rows.

    Reports how many documents fail the rule, how many documents and words removing it would recover,
    and bitmasks of the rules that fail with it always and at least once (null if it never fails).
    """
    mask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    by_rule = mask_counts.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
    failure_bits = col("failure_bits")
    rule_bit = expr("shiftleft(1L, bit)")
    other_bits = failure_bits.bitwiseAND(bitwise_not(rule_bit))
    failed = failure_bits != other_bits
    regained = policy.keeps(other_bits) & ~policy.keeps(failure_bits)
    return by_rule.groupBy("bit", "rule").agg(
        F.sum(when(failed, col("documents")).otherwise(0)).alias("failed_documents"),
        F.sum(when(regained, col("documents")).otherwise(0)).alias(
            "regained_documents"
        ),
        F.sum(when(regained, col("words")).otherwise(0)).alias("regained_words"),
        bit_and(when(failed, other_bits)).alias("always_with"),
        bit_or(when(failed, other_bits)).alias("ever_with"),
    )


def _compute_quality_metrics(docs: DataFrame) -> DataFrame:
    text, lines = text_or_empty(), col("lines")
    tokenized = docs.select(
        "doc_id",
        "text",
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # Equal windows have equal hashes, so only build and compare window strings for texts with a duplicate hash.
    hashed = tokenized.withColumn(
        "hashes",
        _map_sliding_windows("words", WINDOW_WORDS, lambda _, *run: xxhash64(*run)),
    )
    windows = when(
        _count_duplicates(col("hashes")) > 0,
        _map_sliding_windows("words", WINDOW_WORDS, _window_with_offset),
    )
    return hashed.withColumn("sorted", sort_array(windows)).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
        _count_duplicates(lines).cast("long").alias("n_dup_lines"),
        coalesce(_count_repeated_words("sorted"), lit(0))
        .cast("long")
        .alias("n_repeat_words"),
        size(lines).cast("long").alias("n_lines"),
        count_matches(text, r"\p{Lu}").alias("n_capitals"),
        count_matches(text, "[0-9]").alias("n_digits"),
        count_matches(text, "[.!?。]+").alias("n_sentence_ends"),
    )


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _map_sliding_windows(
    array_col: str, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to the start offset and elements of each sliding window of size ``width``.

    The array is passed by column name because an expression would be re-evaluated for every window.
    """
    items = col(array_col)
    last_items = F.slice(items, width, size(items))
    return transform(
        last_items,
        lambda last, start: func(
            start, *(items[start + i] for i in range(width - 1)), last
        ),
    )


def _window_with_offset(start: Column, *run: Column) -> Column:
    return struct(concat_ws(" ", *run).alias("window"), start.alias("start"))


def _count_repeated_words(sorted_windows_col: str) -> Column:
    """Count the words covered by any repeated window. Windows must be sorted so that duplicates are adjacent."""

    def get_duplicate_starts(_: Column, left: Column, right: Column) -> Column:
        return when(
            left["window"] == right["window"], array(left["start"], right["start"])
        )

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return struct(
            end.alias("end"),
            (acc["words"] + end - greatest(start, acc["end"])).alias("words"),
        )

    starts = sort_array(
        flatten(
            array_compact(
                _map_sliding_windows(sorted_windows_col, 2, get_duplicate_starts)
            )
        )
    )
    return aggregate(
        starts, struct(lit(0).alias("end"), lit(0).alias("words")), accumulate_coverage
    )["words"]
