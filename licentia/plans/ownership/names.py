"""Fuzzy matching of near-duplicate names that exact deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, reverse, when

from licentia.functions.text import name_skeleton
from licentia.model import ACCOUNT
from licentia.operators.joins import skew_join, union_by_name
from licentia.operators.similarity import (
    find_single_edit_pairs,
    find_similar_by_trigrams,
)
from licentia.plans.registry.cleaning import get_person_accounts
from licentia.sources.scratch import materialize, materialize_all


def find_person_name_variants(owners: DataFrame) -> DataFrame:
    """Find all pairs of full names one edit apart, with their individual and shared account counts.

    Only the accounts of the rarer name are looked up, so a common name's rows aren't replicated per variant.
    """
    names = materialize(
        owners.filter(col("full_name") != "")
        .groupBy(col("full_name").alias("name"))
        .agg(count_distinct(ACCOUNT).alias("accounts")),
        "names",
    )
    pairs = find_single_edit_pairs(names.select("name"))
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, names.toDF(f"name_{side}", f"accounts_{side}"), [f"name_{side}"]
        )

    name_pair = array("name_a", "name_b")
    rarer_first = when(col("accounts_a") <= col("accounts_b"), name_pair).otherwise(
        reverse(name_pair)
    )
    pairs, person_accounts = materialize_all(
        pairs=pairs, people=get_person_accounts(owners)
    )
    rarer_accounts = skew_join(
        pairs.withColumn("full_name", rarer_first[0]), person_accounts, ["full_name"]
    )
    shared_accounts = skew_join(
        rarer_accounts.withColumn("full_name", rarer_first[1]),
        person_accounts,
        person_accounts.columns,
        "semi",
    )
    return (
        union_by_name(pairs, shared_accounts)
        .groupBy(pairs.columns)
        .agg(count(ACCOUNT).alias("shared_accounts"))
    )


def find_business_name_variants(
    licenses: DataFrame, owners: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of similar legal names across both exports, ignoring case, spacing and punctuation."""
    legal_names = (
        licenses.select("legal_name").union(owners.select("legal_name")).distinct()
    )
    return find_similar_by_trigrams(
        legal_names.select(name_skeleton(col("legal_name")).alias("name")).distinct(),
        threshold,
    )
