"""Graphs of businesses connected by ownership. Duplicate input rows do not affect the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, nullif, upper

from licentia.model import ACCOUNT
from licentia.operators.graph import connected_components, shortest_paths, star_edges
from licentia.operators.joins import fan_out_join, skew_join, union_by_name
from licentia.sources.scratch import materialize


def group_connected_accounts(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared individual or company owners.

    Return each owned account with its group's size and ``group_id``, the group's smallest account number.
    """
    owners = owners.filter(col(ACCOUNT) != "")
    account_owners = (
        owners.select(
            ACCOUNT,
            col("full_name").alias("person"),
            upper("legal_entity_owner").alias("company"),
        )
        .unpivot(ACCOUNT, ["person", "company"], "kind", "owner")
        .filter(col("owner") != "")
    )
    components = connected_components(
        star_edges(account_owners, ACCOUNT)
    ).withColumnRenamed("node", ACCOUNT)
    groups = materialize(
        owners.select(ACCOUNT)
        .distinct()
        .join(components, ACCOUNT, "left")
        .select(ACCOUNT, coalesce("component", ACCOUNT).alias("group_id")),
        "groups",
    )
    group_licenses = (
        skew_join(licenses.select(ACCOUNT, "license_id"), groups, [ACCOUNT])
        .drop(ACCOUNT)
        .distinct()
    )
    group_sizes = (
        union_by_name(groups, group_licenses)
        .groupBy("group_id")
        .agg(
            count(ACCOUNT).alias("group_accounts"),
            count("license_id").alias("group_licenses"),
        )
    )
    return skew_join(groups, group_sizes, ["group_id"])


def find_transitive_holders(owners: DataFrame) -> DataFrame:
    """Find every direct and indirect holder of each account, and flag the ultimate holders.

    An account is held by every other account whose legal name matches one of its owning companies.
    """
    owners = owners.filter(col(ACCOUNT) != "")

    def select_account_names(name_col: str, account_alias: str) -> DataFrame:
        return owners.filter(col(name_col) != "").select(
            col(ACCOUNT).alias(account_alias), upper(name_col).alias("name")
        )

    subsidiaries = select_account_names("legal_entity_owner", "source")
    candidate_holders = select_account_names("legal_name", "target")
    edges = fan_out_join(subsidiaries, candidate_holders, ["name"], distinct=True)
    paths = shortest_paths(edges.drop("name")).toDF(ACCOUNT, "holder_account", "depth")

    direct_holdings = paths.filter(col("depth") == 1).select(ACCOUNT, "depth")
    persons = owners.select(
        ACCOUNT, nullif("full_name", lit("")).alias("person")
    ).distinct()
    holder_stats = (
        union_by_name(persons, direct_holdings)
        .groupBy(col(ACCOUNT).alias("holder_account"))
        .agg(
            (count("depth") == 0).alias("is_ultimate"),
            count("person").alias("holder_persons"),
        )
    )
    return skew_join(paths, holder_stats, ["holder_account"])
