"""Prediction of an application's processing time from features known at submission."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from licentia.functions.text import name_skeleton
from licentia.operators.joins import skew_join
from licentia.sources.scratch import materialize

TRAINING_CUTOFF = date(2023, 1, 1)

_APPLICATION_KEY = ("license_id", "application_created_date", "date_issued")
_FEATURE_COLUMNS = ("license_description", "application_type")
# The effect of a category with this many training applications is shrunk by half.
_SMOOTHING_WEIGHT = 2


def predict_delays(
    licenses: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return actual and predicted processing days for applications issued on or after ``training_cutoff``.

    The prediction is the median delay multiplied by factors for license type and application type.
    Factors are fitted in sequence, each to the median log-scale residual of the training set, which
    makes them robust to placeholder dates. Unseen categories get a factor of 1.
    """
    applications = materialize(
        licenses.withColumn(
            "actual_days", datediff("date_issued", "application_created_date")
        )
        .filter(col("actual_days") >= 0)
        .groupBy(*_APPLICATION_KEY, "actual_days")
        .agg(
            *(
                name_skeleton(F.max(feature)).alias(feature)
                for feature in _FEATURE_COLUMNS
            )
        ),
        "applications",
    )
    is_training = col("date_issued") < training_cutoff
    log_days = log1p("actual_days")
    baseline = (
        applications.filter(is_training)
        .agg(approx_percentile(log_days, 0.5))
        .first()[0]
    )

    fitted = applications.withColumn("expected", lit(baseline or 0.0))
    for feature in _FEATURE_COLUMNS:
        shrinkage_factor = count("*") / (count("*") + _SMOOTHING_WEIGHT)
        effect = approx_percentile(log_days - col("expected"), 0.5) * shrinkage_factor
        effects = materialize(
            fitted.filter(is_training).groupBy(feature).agg(effect.alias("effect")),
            "effects",
        )
        fitted = skew_join(fitted, effects, [feature], "left")
        fitted = fitted.withColumn(
            "expected", col("expected") + zeroifnull("effect")
        ).drop("effect")
    predicted_days = greatest(expm1("expected"), lit(0.0))
    return fitted.filter(~is_training).select(
        *_APPLICATION_KEY, "actual_days", predicted_days.alias("predicted_days")
    )
