"""License holdings by owner. Duplicate license rows do not affect these results."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from licentia.model import ACCOUNT, REPORT_DAY, TERM_END, TERM_START
from licentia.operators.counting import count_distinct_members
from licentia.operators.joins import fan_out_join, skew_join, union_by_name
from licentia.plans.registry.cleaning import has_status, get_person_accounts
from licentia.sources.scratch import materialize_all

_DAYS_PER_BIN = 32


def collect_sorted_names(col_name: str) -> Column:
    """Aggregate a column's distinct non-null, non-empty values into an array sorted by code point."""
    return sort_array(collect_set(nullif(col(col_name), lit(""))))


def list_or_empty(col_name: str) -> Column:
    """Default a :func:`collect_sorted_names` column to an empty array where an outer join matched no owners."""
    return coalesce(col_name, array().cast("array<string>")).alias(col_name)


def aggregate_license_owners(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one row per license with its cleaned owner row count and lists of individual and company owners."""
    owner_lists = (
        owners.filter(col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            count("*").alias("rows"),
            collect_sorted_names("full_name").alias("persons"),
            collect_sorted_names("legal_entity_owner").alias("entities"),
        )
    )
    issue_dates = licenses.groupBy("license_id", ACCOUNT).agg(
        F.max("date_issued").alias("date_issued")
    )
    return skew_join(issue_dates, owner_lists, [ACCOUNT], "left").select(
        *issue_dates.columns,
        zeroifnull("rows").alias("owner_rows"),
        list_or_empty("persons"),
        list_or_empty("entities"),
    )


def build_owner_portfolios(
    licenses: DataFrame, owners: DataFrame, as_of_date: date = REPORT_DAY
) -> DataFrame:
    """Count each person's distinct accounts, licenses, wards and active licenses, with first and last issue dates."""
    is_active = has_status("ISSUED") & lit(as_of_date).between(
        col(TERM_START), col(TERM_END)
    )
    measures = {
        "licenses": col("license_id"),
        "wards": col("ward"),
        "active_licenses": when(is_active, col("license_id")),
    }
    measure_values = (
        licenses.withColumns(measures)
        .unpivot(ACCOUNT, list(measures), "measure", "item")
        .dropna()
    )
    person_accounts = get_person_accounts(owners)
    counts = count_distinct_members(person_accounts, measure_values, ACCOUNT, "item")

    issue_dates = licenses.groupBy(ACCOUNT).agg(
        F.min("date_issued").alias("first"), F.max("date_issued").alias("last")
    )
    return (
        union_by_name(skew_join(person_accounts, issue_dates, [ACCOUNT]), counts)
        .groupBy("full_name")
        .agg(
            count(ACCOUNT).alias("accounts"),
            *(
                F.sum(when(col("measure") == name, col("members")).otherwise(0)).alias(
                    name
                )
                for name in measures
            ),
            F.min("first").alias("first_issued"),
            F.max("last").alias("last_issued"),
        )
    )


def rank_owners_by_ward(
    licenses: DataFrame, owners: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` people in each ward by license count, with their share of the ward's licenses.

    Each task keeps only its local top N per ward before the shuffle for the final ranking.
    """
    ward_licenses = licenses.filter(col("ward").isNotNull()).select(
        ACCOUNT, "ward", "license_id"
    )
    rank = row_number().over(
        Window.partitionBy("ward").orderBy(desc("members"), "full_name")
    )
    ranked = count_distinct_members(
        get_person_accounts(owners), ward_licenses, ACCOUNT, "license_id"
    ).withColumn("position", rank)
    ward_totals = ward_licenses.groupBy("ward").agg(
        count_distinct("license_id").alias("total")
    )
    return (
        ranked.filter(col("position") <= top_n)
        .join(ward_totals, "ward")
        .withColumns(
            {"licenses": col("members"), "share": col("members") / col("total")}
        )
        .select("ward", "position", "full_name", "licenses", "share")
    )


def find_reopenings(
    licenses: DataFrame, owners: DataFrame, within_days: int = 365
) -> DataFrame:
    """Find people with an account first licensed up to ``within_days`` after a revocation on another of theirs.

    A revocation's window ends no later than the next revocation, so each pair of accounts matches once.
    Joining on person and date bin avoids a cross join of each person's accounts.
    """
    licenses = licenses.filter(col(ACCOUNT) != "")
    revoked_on = col("revoked_on")
    opened_on = col("opened_on")
    next_revocation = lead(revoked_on).over(
        Window.partitionBy(ACCOUNT).orderBy(revoked_on)
    )
    revocations = (
        licenses.filter(has_status("REVOKED"))
        .select(ACCOUNT, col("license_status_change_date").alias("revoked_on"))
        .dropna()
        .distinct()
        .withColumn("until", least(date_add(revoked_on, within_days), next_revocation))
    )
    openings = (
        licenses.groupBy(ACCOUNT).agg(F.min("date_issued").alias("opened_on")).dropna()
    )

    person_accounts = get_person_accounts(owners)
    old_accounts = skew_join(person_accounts, revocations, [ACCOUNT]).withColumnRenamed(
        ACCOUNT, "old_account"
    )
    new_accounts = skew_join(person_accounts, openings, [ACCOUNT]).withColumnRenamed(
        ACCOUNT, "new_account"
    )
    binned = materialize_all(
        revocations=old_accounts.withColumn(
            "bin", explode(sequence(_date_bin(revoked_on), _date_bin(col("until"))))
        ),
        openings=new_accounts.withColumn("bin", _date_bin(opened_on)),
    )
    return (
        fan_out_join(*binned, ["full_name", "bin"])
        .filter((opened_on > revoked_on) & (opened_on <= col("until")))
        .filter(col("old_account") != col("new_account"))
        .withColumn("days_between", datediff(opened_on, revoked_on))
        .select(
            "full_name",
            "old_account",
            "new_account",
            revoked_on,
            opened_on,
            "days_between",
        )
    )


def _date_bin(date_col: Column) -> Column:
    return floor(unix_date(date_col) / _DAYS_PER_BIN)
