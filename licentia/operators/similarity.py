"""Fuzzy name matching without an all-pairs comparison.

Both joins take a DataFrame with a single ``name`` column of distinct values and return pairs with
``name_a`` < ``name_b``. They shuffle hashes rather than names, so cost stays linear in name length.
Candidates are verified against the actual names, so hash collisions can't cause false positives.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    row_number,
    sequence,
    size,
    substr,
    xxhash64,
)

from licentia.functions.columns import evaluate_once
from licentia.functions.text import trigrams
from licentia.operators.joins import fan_out_join, skew_join
from licentia.sources.scratch import materialize

_HASHES_PER_BAND = 6
# Keeps floating-point error from rejecting a pair that is exactly at the threshold.
_EPSILON = 1e-9


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Find all pairs of names that differ by one inserted, deleted or substituted code point.

    Deleting the differing position makes two such names equal, or turns the longer into the shorter.
    Nearly all candidates found this way are true matches, so cost scales with the output size.
    """
    name = col("name")
    deletion_variant = concat(
        F.left(name, col("position") - 1), substr(name, col("position") + 1)
    )
    hashed_names = names.filter(name != "").withColumn("id", xxhash64(name))
    deletions = hashed_names.withColumn(
        "position", explode(sequence(lit(1), length(name)))
    ).select("id", "position", xxhash64(deletion_variant).alias("rest"))
    left, right = _self_join_sides(deletions, ["id"])
    # Spark underestimates the size of exploded data, so hint a sort-merge join to prevent a broadcast.
    substitutions = (
        left.hint("merge")
        .join(right, ["rest", "position"])
        .filter(col("id_a") < col("id_b"))
    )
    insertions = left.hint("merge").join(
        hashed_names.select(col("id").alias("rest")), "rest", "semi"
    )
    candidates = substitutions.select("id_a", "id_b").union(
        insertions.select("id_a", "rest")
    )
    return _resolve_pair_names(candidates, hashed_names).filter(
        levenshtein("name_a", "name_b", 1) == 1
    )


def find_similar_by_trigrams(
    names: DataFrame, threshold: float = 0.8, miss_rate: float = 0.01, crowd: int = 256
) -> DataFrame:
    """Find pairs of names whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    MinHash LSH generates the candidates. A pair at the threshold is missed with probability at most
    ``miss_rate``, and more similar pairs far less often. Buckets with more than ``crowd`` names (e.g.
    from a common suffix) are split further without losing any matches.
    """
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(min(threshold, 0.999) ** _HASHES_PER_BAND))
    )
    names = materialize(
        names.filter(length("name") >= 3).withColumn("id", xxhash64("name")), "names"
    )
    signatures = materialize(
        _signatures(_hash_trigrams(names.repartition("id")), num_bands), "signatures"
    )
    members = signatures.withColumn("bucket", explode_outer("buckets")).drop("buckets")
    bucket_sizes = members.groupBy("bucket").count()
    hot_buckets = materialize(
        bucket_sizes.filter(col("count") > crowd).select("bucket"), "crowded"
    )

    signature_cols = ["id", "grams", "bitmap"]
    left, right = _self_join_sides(
        skew_join(members, hot_buckets, ["bucket"], "anti"), signature_cols
    )
    candidates = left.hint("merge").join(right, "bucket")
    if not hot_buckets.isEmpty():
        rebucketed = _split_by_rare_grams(
            skew_join(members, hot_buckets, ["bucket"], "semi"), names, threshold
        )
        hot_candidates = fan_out_join(
            *_self_join_sides(materialize(rebucketed, "split"), signature_cols),
            ["bucket"],
        )
        candidates = candidates.unionByName(hot_candidates)

    pairs = candidates.filter(
        (col("id_a") < col("id_b")) & _passes_bitmap_filter(threshold)
    ).select("id_a", "id_b")
    grams_a = trigrams(col("name_a"))
    grams_b = trigrams(col("name_b"))
    similarity = size(array_intersect(grams_a, grams_b)) / size(
        array_union(grams_a, grams_b)
    )
    return (
        _resolve_pair_names(pairs, names)
        .withColumn("similarity", evaluate_once(similarity))
        .filter(col("similarity") >= threshold)
    )


def _hash_trigrams(names: DataFrame) -> DataFrame:
    """Hash each distinct trigram of each name."""
    grams = names.select("id", explode_outer(trigrams(col("name"))).alias("gram"))
    return grams.withColumn("gram", xxhash64("gram"))


def _signatures(grams: DataFrame, num_bands: int) -> DataFrame:
    """Compute each name's trigram count (``grams``), trigram ``bitmap`` and one LSH bucket per band."""

    def build_bucket_expr(band: int) -> str:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return (
            f"xxhash64({', '.join(f'min(xxhash64({seed}, gram))' for seed in seeds)})"
        )

    return grams.groupBy("id").agg(
        count("*").alias("grams"),
        expr("bit_or(shiftleft(1L, int(gram & 63)))").alias("bitmap"),
        expr(f"array({', '.join(map(build_bucket_expr, range(num_bands)))})").alias(
            "buckets"
        ),
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Return false only for pairs guaranteed to be below ``threshold``, without reading their names.

    Each bit that differs between two bitmaps implies at least one trigram unique to one of the names.
    """
    count_a = col("grams_a")
    count_b = col("grams_b")
    min_difference = greatest(
        bit_count(col("bitmap_a").bitwiseXOR(col("bitmap_b"))), F.abs(count_a - count_b)
    )
    return (
        min_difference
        <= (count_a + count_b) * ((1 - threshold) / (1 + threshold)) + _EPSILON
    )


def _split_by_rare_grams(
    members: DataFrame, names: DataFrame, threshold: float
) -> DataFrame:
    """Assign each name to a sub-bucket for each of its rarest trigrams in the bucket (prefix filtering).

    Two sets can only meet the threshold if the rarest ``1 - threshold`` of their trigrams, plus one,
    overlap. The trigrams that made the bucket hot are its most frequent, so they are never used.
    """
    grams = members.join(
        _hash_trigrams(names.join(members, "id", "semi")).hint("merge"), "id"
    )
    gram_counts = skew_join(
        grams.hint("merge"), grams.groupBy("bucket", "gram").count(), ["bucket", "gram"]
    )
    rarity_rank = row_number().over(
        Window.partitionBy("id", "bucket").orderBy("count", "gram")
    )
    return (
        gram_counts.withColumn("rarity", rarity_rank)
        .filter(
            (col("rarity") <= col("grams") * (1 - threshold) + 1 + _EPSILON)
            & (col("count") > 1)
        )
        .withColumn("bucket", xxhash64("bucket", "gram"))
        .select(members.columns)
    )


def _self_join_sides(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join, with ``columns`` suffixed by ``_a`` and ``_b``."""
    left, right = (
        df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})
        for suffix in "ab"
    )
    return left, right


def _resolve_pair_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Deduplicate ID pairs and look up their names, ordering each pair by code point."""
    names_a, names_b = _self_join_sides(names, ["id", "name"])
    name_pairs = skew_join(
        skew_join(pairs.distinct(), names_a, ["id_a"]), names_b, ["id_b"]
    )
    return name_pairs.select(
        least("name_a", "name_b").alias("name_a"),
        greatest("name_a", "name_b").alias("name_b"),
    )
