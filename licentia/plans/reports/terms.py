"""Reports on license terms. Start and end dates are inclusive, and duplicate rows don't affect results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    sequence,
    when,
    year,
)

from licentia.functions.dates import count_anniversaries, first_of_month, month_number
from licentia.model import ACCOUNT, REPORT_DAY, TERM_END, TERM_START
from licentia.operators.intervals import (
    count_distinct_per_step,
    assign_coverage_periods,
)
from licentia.operators.joins import skew_join
from licentia.operators.sequences import latest_record
from licentia.plans.ownership.holdings import list_or_empty, collect_sorted_names
from licentia.plans.registry.cleaning import has_status

# Identifies a license across all of its terms.
LICENSE_NUMBER_KEY = (ACCOUNT, "license_number")


def filter_valid_terms(licenses: DataFrame) -> DataFrame:
    """Return rows where both term dates are non-null and the start is on or before the end."""
    return licenses.filter(col(TERM_START) <= col(TERM_END))


def count_in_term_by_month(
    licenses: DataFrame, end_date: date = REPORT_DAY
) -> DataFrame:
    """Count the distinct licenses and accounts in term on the first day of each month, by license type."""
    first_month = month_number(date_sub(TERM_START, 1)) + 1
    last_month = month_number(least(TERM_END, lit(end_date)))
    month_ranges = filter_valid_terms(licenses).withColumns(
        {"first": first_month, "last": last_month}
    )
    counts = count_distinct_per_step(
        month_ranges,
        ["license_description"],
        "first",
        "last",
        ["license_id", ACCOUNT],
        "month",
    )
    return counts.select(
        first_of_month(col("month")).alias("month_start"),
        "license_description",
        col("license_id").alias("licenses"),
        col(ACCOUNT).alias("accounts"),
    )


def compute_coverage_periods(licenses: DataFrame) -> DataFrame:
    """Return each license's continuous coverage periods, with the term count and preceding gap for each."""
    terms = filter_valid_terms(licenses).filter(col("license_number") != "")
    return (
        skew_join(
            terms,
            assign_coverage_periods(terms, LICENSE_NUMBER_KEY, TERM_START, TERM_END),
            [*LICENSE_NUMBER_KEY, TERM_START],
        )
        .groupBy(*LICENSE_NUMBER_KEY, "spell_start", "spell_end", "lapse_days")
        .agg(count_distinct("license_id").alias("terms"))
        .select(*LICENSE_NUMBER_KEY, "spell_start", "spell_end", "terms", "lapse_days")
    )


def build_renewal_reminders(
    licenses: DataFrame,
    owners: DataFrame,
    as_of: date = REPORT_DAY,
    notice_days: int = 90,
) -> DataFrame:
    """Return issued licenses whose latest term expires within ``notice_days`` of ``as_of``, with owner contacts."""
    expiring = (
        licenses.filter((col("license_number") != "") & (col(TERM_END) >= as_of))
        .withColumns({"expires_on": col(TERM_END), "issued": has_status("ISSUED")})
        .groupBy(*LICENSE_NUMBER_KEY)
        .agg(latest_record(["expires_on", "issued"], ["license_id"]).alias("term"))
        .withColumn("days_left", datediff("term.expires_on", lit(as_of)))
        .filter(col("term.issued") & (col("days_left") <= notice_days))
    )
    matched_owners = skew_join(
        owners, expiring.select(ACCOUNT).distinct(), [ACCOUNT], "semi"
    )
    contacts = matched_owners.groupBy(ACCOUNT).agg(
        collect_sorted_names("full_name").alias("contacts")
    )
    return skew_join(expiring, contacts, [ACCOUNT], "left").select(
        *LICENSE_NUMBER_KEY,
        "term.license_id",
        "term.expires_on",
        "days_left",
        list_or_empty("contacts")
    )


def compute_cohort_survival(licenses: DataFrame, as_of: date = REPORT_DAY) -> DataFrame:
    """Compute the fraction of each opening-year cohort still licensed after ``years`` years.

    Only accounts opened at least that many years before ``as_of`` are eligible.
    """
    lifespans = (
        filter_valid_terms(licenses)
        .filter(col(ACCOUNT) != "")
        .groupBy(ACCOUNT)
        .agg(F.min(TERM_START).alias("opened"), F.max(TERM_END).alias("closed"))
    )
    opened = col("opened")
    cohort_counts = lifespans.groupBy(
        year(opened).alias("cohort_year"),
        count_anniversaries(opened, lit(as_of)).alias("age"),
        count_anniversaries(opened, least("closed", lit(as_of))).alias("lasted"),
    ).count()
    return (
        cohort_counts.filter(col("age") >= 1)
        .withColumn("years", explode(sequence(lit(1), "age")))
        .groupBy("cohort_year", "years")
        .agg(
            F.sum("count").alias("eligible"),
            F.sum(when(col("lasted") >= col("years"), col("count")).otherwise(0)).alias(
                "survivors"
            ),
        )
        .withColumn("survival_rate", col("survivors") / col("eligible"))
    )
