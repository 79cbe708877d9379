"""Checks for unmatched and conflicting records in the join between licenses and owners.

Both sides are aggregated by account or name before they are compared, so large accounts
don't cause skew. Duplicate license rows are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    try_divide,
    upper,
    when,
)

from licentia.functions.text import loose_key, name_skeleton, numeric_key
from licentia.model import ACCOUNT
from licentia.operators.cleaning import select_from_distinct_rows
from licentia.operators.counting import count_distinct_members
from licentia.operators.joins import fan_out_join, skew_join, union_by_name
from licentia.sources.scratch import materialize


def compute_account_coverage(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each account's cleaned row count on each side, and its count and share of the merged rows."""
    license_rows = col("license_rows")
    owner_rows = col("owner_rows")
    status = (
        when(owner_rows == 0, "no_owner")
        .when(license_rows == 0, "no_license")
        .otherwise("matched")
    )
    accounts = _count_per_account(
        license_rows=select_from_distinct_rows(licenses, [ACCOUNT]), owner_rows=owners
    ).withColumns(
        {"status": status, "merged_rows": license_rows * greatest(owner_rows, lit(1))}
    )
    total_merged_rows = accounts.agg(F.sum("merged_rows")).scalar()
    return accounts.withColumn(
        "merged_share", try_divide("merged_rows", total_merged_rows)
    )


def find_key_inference_mismatches(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Find licensed accounts that lose or gain cleaned owner rows if the owner join key is inferred as numeric."""
    licenses = select_from_distinct_rows(licenses, [ACCOUNT])
    numeric_key_owners = owners.withColumn(ACCOUNT, numeric_key(col(ACCOUNT)))
    text_count = col("text_owners")
    numeric_count = col("numeric_owners")
    return (
        _count_per_account(
            license_rows=licenses, text_owners=owners, numeric_owners=numeric_key_owners
        )
        .filter((col("license_rows") > 0) & (text_count != numeric_count))
        .withColumn(
            "effect", when(numeric_count < text_count, "loses").otherwise("gains")
        )
    )


def find_unmatched_owners(typed_licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the owner rows dropped by the merge, with a ``reason``. ``typed_licenses`` includes rejected rows."""
    accounts = typed_licenses.groupBy(ACCOUNT).agg(
        bool_or(col("license_id").isNotNull()).alias("any_kept")
    )
    reason = (
        when(col(ACCOUNT).isNull(), "null_key")
        .when(col("any_kept").isNull(), "no_license")
        .when(~col("any_kept"), "licenses_rejected")
    )
    owners_with_reason = skew_join(owners, accounts, [ACCOUNT], "left").withColumn(
        "reason", reason
    )
    return owners_with_reason.filter(col("reason").isNotNull()).drop("any_kept")


def propose_owner_accounts(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Find candidate owner accounts for each unmatched license by normalized key, falling back to legal name.

    ``owner_account`` is set only if there is exactly one candidate.
    """
    key_cols = ["license_id", ACCOUNT]
    name = upper("legal_name").alias("name")
    unmatched = materialize(
        skew_join(
            licenses.select(*key_cols, name),
            owners.select(ACCOUNT).distinct(),
            [ACCOUNT],
            "anti",
        ).distinct(),
        "unmatched",
    )
    candidates = owners.filter(col(ACCOUNT) != "").select(
        col(ACCOUNT).alias("candidate"), name
    )
    key_matches = (
        candidates.groupBy(loose_key(col("candidate")).alias("loose"))
        .agg(
            _proposal_struct(
                "loose_key", count_distinct("candidate"), F.min("candidate")
            ).alias("by_key")
        )
        .filter(col("loose") != "")
    )
    name_matches = count_distinct_members(
        unmatched, candidates.filter(col("name") != ""), "name", "candidate"
    ).select(
        *key_cols,
        _proposal_struct("legal_name", col("members"), col("example")).alias("by_name")
    )
    unmatched_keys = (
        unmatched.select(*key_cols)
        .distinct()
        .withColumn("loose", loose_key(col(ACCOUNT)))
    )
    best_match = coalesce(
        "by_key", "by_name", _proposal_struct("none", lit(0), lit(None).cast("string"))
    )
    proposals = skew_join(unmatched_keys, key_matches, ["loose"], "left").join(
        name_matches, key_cols, "left"
    )
    return proposals.withColumn("best", best_match).select(*key_cols, "best.*")


def find_name_conflicts(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Classify legal name mismatches between an account's licenses and owners: 'blank', 'cosmetic' or 'different'."""
    license_name = col("license_name")
    owner_name = col("owner_name")
    license_names = licenses.groupBy(
        ACCOUNT, col("legal_name").alias("license_name")
    ).agg(count_distinct("license_id").alias("licenses"))
    owner_names = owners.select(ACCOUNT, col("legal_name").alias("owner_name"))
    conflict_type = (
        when((license_name == "") | (owner_name == ""), "blank")
        .when(name_skeleton(license_name) == name_skeleton(owner_name), "cosmetic")
        .otherwise("different")
    )
    return (
        fan_out_join(
            materialize(license_names, "license-names"),
            owner_names,
            [ACCOUNT],
            distinct=True,
        )
        .filter(license_name != owner_name)
        .select(
            ACCOUNT, license_name, owner_name, conflict_type.alias("kind"), "licenses"
        )
    )


def _count_per_account(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per non-null account, naming each count column after its keyword argument."""
    tagged = union_by_name(
        *(df.select(ACCOUNT, lit(True).alias(name)) for name, df in tables.items())
    )
    return (
        tagged.dropna(subset=ACCOUNT)
        .groupBy(ACCOUNT)
        .agg(*(count(name).alias(name) for name in tables))
    )


def _proposal_struct(
    method: str, candidate_count: Column, candidate_account: Column
) -> Column:
    return struct(
        lit(method).alias("method"),
        candidate_count.cast("bigint").alias("candidates"),
        when(candidate_count == 1, candidate_account).alias("owner_account"),
    )
