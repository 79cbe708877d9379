"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

:func:`compute_document_sizes` measures a corpus, :func:`plan_mix` decides how often each source is repeated,
and :func:`with_copy_counts` or :func:`mix` applies that plan. A plan has one row per source, so texts are
not shuffled as long as it is small enough for Spark to broadcast. Null is treated as a separate source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from licentia.llm.words import WORD_PATTERN, count_matches, text_or_empty
from licentia.operators.joins import skew_join
from licentia.operators.ordering import with_row_number
from licentia.sources.scratch import materialize

# The partial epoch cutoff is narrowed down by the top 12 bits of the sampling key, then 24, then all 64.
_DROPPED_BITS = (52, 40, 0)


class MixPlan(NamedTuple):
    """Each source's ``source_size``, ``target``, full epochs (``passes``) and partial epoch cutoff, plus the seed."""

    sources: DataFrame
    seed: int


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``text_hash`` and ``size`` in words (0 for null text)."""
    size = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    return materialize(docs.select("doc_id", "source", _text_hash(), size), "sizes")


def assign_cyclic_weights(df: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = with_row_number(df.select("source").distinct(), asc_nulls_last("source"))
    weights = lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> MixPlan:
    """Allocate ``scale`` times the total word count across sources by ``weight``, capping each at ``max_epochs``.

    Sources above their cap are clamped and the excess is redistributed by weight until none exceeds
    its cap. If all are clamped, the mix is smaller than requested. Sources with no positive weight or
    no words get no allocation; multiple weights for the same source are summed.

    Each target is met with full epochs plus one partial epoch, which follows a seeded random order and
    stops at the document boundary nearest the target. The word count is therefore off by at most half a
    document. Rows with the same id and text are sampled as one document and get the same number of copies.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        skew_join(source_sizes, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        ),
        "sources",
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = sources.withColumn(
        "target", _allocate_targets(sources, scale, max_epochs)
    ).withColumn("passes", full_epochs)
    remainders = targets.select(
        "source", (col("target") - col("passes") * col("source_size")).alias("rest")
    )
    cutoffs = _find_partial_epoch_cutoffs(
        sizes.select("source", "size", _sampling_key(seed).alias("draw")),
        remainders.filter("rest > 0"),
    )
    return MixPlan(
        materialize(skew_join(targets, cutoffs, ["source"], "left"), "mix"), seed
    )


def with_copy_counts(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Add the planned ``source_size``, ``target`` and ``copies`` to the output of :func:`compute_document_sizes`."""
    sampling_key = _sampling_key(plan.seed)
    in_partial_epoch = (sampling_key < col("end_draw")) | (
        (sampling_key == col("end_draw")) & col("end_taken")
    )
    copies = col("passes") + when(in_partial_epoch, 1).otherwise(0)
    sizes_with_plan = skew_join(sizes, plan.sources, ["source"])
    return sizes_with_plan.select(
        *sizes.columns, "source_size", "target", copies.cast("int").alias("copies")
    )


def mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Replicate each row by its planned copy count, preserving all columns. Empty input produces empty output."""
    keyed_docs = docs.select("doc_id", "source", _text_hash(), struct("*").alias("row"))
    replicated_docs = with_copy_counts(keyed_docs, plan).select(
        "row", explode(array_repeat(lit(0), col("copies")))
    )
    return replicated_docs.select("row.*")


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _sampling_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the document and the seed."""
    return xxhash64(lit(seed), "doc_id", "text_hash")


def _allocate_targets(sources: DataFrame, scale: float, max_epochs: float) -> Column:
    """Compute each source's target. Each iteration aggregates to one row and raises the words per unit of weight."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = (weight > 0) & (weight * level >= cap)
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            when(is_clamped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_clamped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return least(weight * level, cap)
        level = next_level


def _find_partial_epoch_cutoffs(
    keyed_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find each source's cutoff key (``end_draw``) for ``rest`` words, and whether that document is included.

    Each iteration sums word counts over at most 4,096 sampling key buckets and descends into the one containing
    the cutoff. The last iteration sorts about one sixteen-millionth of a source, so no source is fully sorted.
    """
    bucket_window = Window.partitionBy("source").orderBy("range")
    candidates = skew_join(keyed_sizes, remainders, ["source"])
    for dropped_bits in _DROPPED_BITS:
        bucket = shiftright("draw", dropped_bits).alias("range")
        bucket_totals = candidates.groupBy("source", bucket).agg(
            F.sum("size").alias("words"), F.max("rest").alias("rest")
        )
        bucket_remainders = bucket_totals.withColumn(
            "rest", col("rest") - (F.sum("words").over(bucket_window) - col("words"))
        )
        cutoffs = bucket_remainders.filter(
            (col("rest") > 0) & (col("rest") <= col("words"))
        )
        candidates = skew_join(
            keyed_sizes.select("*", bucket), cutoffs, ["source", "range"]
        )
    is_included = 2 * col("rest") >= col("words")
    return cutoffs.select(
        "source", col("range").alias("end_draw"), is_included.alias("end_taken")
    )
