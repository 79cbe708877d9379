"""Prediction of the probability that a license term is renewed."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lead, least, lit, row_number

from licentia.functions.text import name_skeleton
from licentia.model import TERM_END, TERM_START
from licentia.operators.joins import skew_join
from licentia.plans.reports.terms import LICENSE_NUMBER_KEY, filter_valid_terms
from licentia.sources.scratch import materialize

TRAINING_CUTOFF = date(2023, 1, 1)

_TERM_KEY = (*LICENSE_NUMBER_KEY, "term_start", "term_end")
_FEATURE_COLUMNS = ("description", "application", "years", "earlier_terms")
_NUM_HASH_FEATURES = 1 << 12
# L2 penalty relative to one training example's loss, so it shrinks rare features' weights and weakens with more data.
_REGULARIZATION_STRENGTH = 2.0


def predict_renewals(
    licenses: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each term ending on or after ``training_cutoff`` with its ``probability`` of being ``renewed``.

    A logistic regression is trained on terms that ended before the cutoff. To avoid leakage, it only uses
    features known at the start of a term: license type, application type, length and number of earlier terms.
    Terms with identical features and label are aggregated into one weighted row to speed up each iteration.
    """
    terms = materialize(_build_term_features(licenses), "terms")
    is_training = col("term_end") < training_cutoff
    label = col("renewed").cast("double").alias("label")
    training_data = materialize(
        terms.filter(is_training).groupBy(*_FEATURE_COLUMNS, label).count(), "cases"
    )
    renewed_count, total_count = training_data.agg(
        F.sum(col("label") * col("count")), F.sum("count")
    ).first()
    if not total_count or renewed_count in (0, total_count):
        probability = lit(((renewed_count or 0) + 1) / ((total_count or 0) + 2))
        return terms.filter(~is_training).select(
            *_TERM_KEY, "renewed", probability.alias("probability")
        )

    feature_columns = list(_FEATURE_COLUMNS)
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=feature_columns,
        categoricalCols=feature_columns,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_STRENGTH / total_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    predictions = estimator.fit(hasher.transform(training_data)).transform(
        hasher.transform(terms.filter(~is_training))
    )
    return predictions.select(
        *_TERM_KEY,
        "renewed",
        vector_to_array(col("probability"))[1].alias("probability")
    )


def _build_term_features(licenses: DataFrame) -> DataFrame:
    """Return one row per term with its features and a ``renewed`` label, true if the license has a later term."""
    terms = (
        filter_valid_terms(licenses)
        .filter(col("license_number") != "")
        .groupBy(
            *LICENSE_NUMBER_KEY,
            col(TERM_START).alias("term_start"),
            col(TERM_END).alias("term_end")
        )
        .agg(
            F.min("license_description").alias("description"),
            F.min("application_type").alias("application"),
        )
    )
    window = Window.partitionBy(*LICENSE_NUMBER_KEY).orderBy("term_start")
    term_starts = terms.select(*LICENSE_NUMBER_KEY, "term_start").distinct()
    window_columns = {
        "renewed": lead("term_start").over(window).isNotNull(),
        "earlier_terms": least(row_number().over(window) - 1, lit(3)),
    }
    return skew_join(
        terms, term_starts.withColumns(window_columns), term_starts.columns
    ).withColumns(
        {
            "description": name_skeleton(col("description")),
            "application": name_skeleton(col("application")),
            "years": least(
                F.round(datediff("term_end", "term_start") / 365).cast("int"), lit(5)
            ),
        }
    )
