"""Test model accuracy against simple baselines on held-out rows, and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random
from statistics import fmean, median

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, when

from licentia.model import TERM_END, TERM_START
from licentia.plans.learning import queries
from licentia.plans.learning.delays import predict_delays
from licentia.plans.learning.districts import cluster_districts
from licentia.plans.learning.renewals import predict_renewals
from licentia.plans.learning.wards import impute_wards, predict_wards
from licentia.plans.registry.inputs import read_cleaned_licenses
from tests.support import to_multiset, create_df, get_reference_rows

TRAINING_CUTOFF = date(2023, 1, 1)


def group_rows_by_location(data_dir: str) -> dict[tuple, list[dict]]:
    rows_by_location = defaultdict(list)
    for row in get_reference_rows(data_dir, "clean_licenses"):
        lat, lon = location = row["latitude"], row["longitude"]
        if (
            None not in location
            and abs(lat) <= 90
            and abs(lon) <= 180
            and location != (0, 0)
        ):
            rows_by_location[location].append(row)
    return rows_by_location


def get_types_by_term(data_dir: str) -> dict[tuple, str | None]:
    types = defaultdict(set)
    for row in get_reference_rows(data_dir, "clean_licenses"):
        if (
            row["license_number"]
            and row[TERM_START]
            and row[TERM_END]
            and row[TERM_START] <= row[TERM_END]
        ):
            term = tuple(
                row[name]
                for name in ("account_number", "license_number", TERM_START, TERM_END)
            )
            types[term] |= {row["license_description"]} - {None}
    return {
        term: min(descriptions, default=None) for term, descriptions in types.items()
    }


def compute_renewal_labels(terms) -> dict[tuple, bool]:
    last_start = {term[:2]: term[2] for term in sorted(terms)}
    return {term: last_start[term[:2]] > term[2] for term in terms}


def compute_wait_days(data_dir: str) -> dict[tuple, int]:
    columns = ("license_id", "application_created_date", "date_issued")
    applications = (
        tuple(row[name] for name in columns)
        for row in get_reference_rows(data_dir, "clean_licenses")
    )
    return {
        key: (key[2] - key[1]).days
        for key in applications
        if None not in key and key[1] <= key[2]
    }


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float(np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2)


def test_each_location_gets_modal_ward_and_prediction_from_training_labels(
    spark, data_dir
):
    expected = Counter()
    for location, rows in group_rows_by_location(data_dir).items():
        ward_counts = Counter(
            row["ward"] for row in rows if row["ward"] and row["ward"] > 0
        )
        known_ward = min(
            ward_counts, key=lambda ward: (-ward_counts[ward], ward), default=None
        )
        expected[
            *location, known_ward, min(row["license_id"] for row in rows) % 5 == 0
        ] += 1
    result = queries.ward_imputation(spark, data_dir).collect()
    assert Counter(row[:4] for row in result) == expected
    assert {row.predicted_ward for row in result} <= {
        row.known_ward for row in result if not row.held_out
    } - {None}


def test_ward_accuracy_meets_nearest_centroid_baseline(spark, sample_dir):
    labeled_rows = [
        row
        for row in queries.ward_imputation(spark, sample_dir).collect()
        if row.known_ward
    ]
    training = defaultdict(list)
    for row in labeled_rows:
        if not row.held_out:
            training[row.known_ward].append(row[:2])
    centroids = {
        ward: np.mean(locations, axis=0) for ward, locations in training.items()
    }
    held_out = [row for row in labeled_rows if row.held_out]
    baseline = fmean(
        min(centroids, key=lambda ward: math.dist(centroids[ward], row[:2]))
        == row.known_ward
        for row in held_out
    )
    assert fmean(row.predicted_ward == row.known_ward for row in held_out) >= baseline


def test_learns_ward_that_surrounds_another(spark):
    rng = Random(1)
    points = [
        (38 + rng.uniform(0, 0.04), -101 + rng.uniform(0, 0.04)) for _ in range(6000)
    ]
    wards = {
        point: 1 if math.dist(point, (38.02, -100.98)) < 0.012 else 2
        for point in points
    }
    train_df = create_df(
        spark,
        "latitude double, longitude double, ward int",
        *((*p, wards[p]) for p in points[:5000]),
    )
    predictions = predict_wards(
        train_df, create_df(spark, "latitude double, longitude double", *points[5000:])
    ).collect()
    assert fmean(row.predicted_ward == wards[row[:2]] for row in predictions) > 0.9


def test_predicts_thousands_of_small_wards_correctly(spark):
    rng = Random(2)
    rows = [
        (
            38 + ward // 50 * 0.05 + rng.uniform(0, 0.01),
            -101 + ward % 50 * 0.05 + rng.uniform(0, 0.01),
            ward,
        )
        for _ in range(5)
        for ward in range(2000)
    ]
    schema = "latitude double, longitude double, ward int"
    train_df = create_df(spark, schema, *rows[2000:])
    held_out_df = create_df(spark, schema, *rows[:2000])
    assert to_multiset(
        predict_wards(train_df, held_out_df.drop("ward"))
    ) == to_multiset(held_out_df)


def test_held_out_wards_do_not_leak_into_predictions(spark, awkward_dir):
    licenses_df = read_cleaned_licenses(spark, awkward_dir)
    imputed_df = impute_wards(licenses_df)
    relabeled_df = licenses_df.join(imputed_df, ["latitude", "longitude"]).withColumn(
        "ward", expr("if(held_out, 99, ward)")
    )
    columns = ("latitude", "longitude", "predicted_ward")
    assert to_multiset(
        impute_wards(relabeled_df.select(licenses_df.columns)), *columns
    ) == to_multiset(imputed_df, *columns)


def test_each_recent_term_gets_renewal_label_and_probability(spark, data_dir):
    renewed = compute_renewal_labels(get_types_by_term(data_dir))
    result = queries.renewal_prediction(spark, data_dir).collect()
    assert Counter(row[:5] for row in result) == Counter(
        (*t, renewed[t]) for t in renewed if t[3] >= TRAINING_CUTOFF
    )
    assert all(0 <= row.probability <= 1 for row in result)


def test_renewal_auc_meets_license_type_baseline_within_tolerance(spark, sample_dir):
    types = get_types_by_term(sample_dir)
    renewed = compute_renewal_labels(types)
    train_labels = defaultdict(list)
    for term in (term for term in types if term[3] < TRAINING_CUTOFF):
        for group in {types[term], None}:
            train_labels[group].append(renewed[term])
    eval_rows = [
        row
        for row in queries.renewal_prediction(spark, sample_dir).collect()
        if row.term_end < date(2025, 7, 1)
    ]
    labels = [row.renewed for row in eval_rows]
    baseline = area_under_curve(
        [
            fmean(train_labels.get(types[row[:4]], train_labels[None]))
            for row in eval_rows
        ],
        labels,
    )
    assert (
        area_under_curve([row.probability for row in eval_rows], labels)
        >= baseline - 0.03
    )


def test_renewal_probability_ignores_later_terms_and_statuses(spark, sample_dir):
    licenses_df = read_cleaned_licenses(spark, sample_dir)
    term_bounds_df = licenses_df.groupBy("account_number", "license_number").agg(
        F.max(TERM_START).alias("last"), F.min(TERM_END).alias("first_end")
    )
    # Drop the last term only for licenses with no terms in the training set, so the model stays the same.
    is_censored = (col("first_end") >= TRAINING_CUTOFF) & (
        col(TERM_START) == col("last")
    )
    censored_df = licenses_df.join(
        term_bounds_df, ["account_number", "license_number"]
    ).filter(~is_censored)
    censored_df = censored_df.drop("license_status", "license_status_change_date")
    full, censored = (
        {row[:4]: row[4:] for row in predict_renewals(df).collect()}
        for df in (licenses_df, censored_df)
    )
    assert any(full[term][0] != censored[term][0] for term in censored)
    assert all(
        math.isclose(full[term][1], censored[term][1], abs_tol=1e-6)
        for term in censored
    )


def test_each_recent_application_gets_actual_and_predicted_delay(spark, data_dir):
    result = queries.issue_delay_prediction(spark, data_dir).collect()
    expected = Counter(
        (*key, days)
        for key, days in compute_wait_days(data_dir).items()
        if key[2] >= TRAINING_CUTOFF
    )
    assert Counter(row[:4] for row in result) == expected
    assert all(0 <= row.predicted_days < math.inf for row in result)


def test_delay_prediction_outperforms_median_baseline(spark, sample_dir):
    median_days = median(
        days
        for key, days in compute_wait_days(sample_dir).items()
        if key[2] < TRAINING_CUTOFF
    )
    result = queries.issue_delay_prediction(spark, sample_dir).collect()
    median_abs_error = median(
        abs(row.predicted_days - row.actual_days) for row in result
    )
    assert median_abs_error <= 0.75 * median(
        abs(median_days - row.actual_days) for row in result
    )


def test_delay_prediction_ignores_actual_issue_date(spark, awkward_dir):
    licenses_df = read_cleaned_licenses(spark, awkward_dir).filter(
        "date_issued >= application_created_date"
    )
    shifted_date = when(
        col("date_issued") >= TRAINING_CUTOFF, date_add("date_issued", 30)
    ).otherwise(col("date_issued"))
    columns = ("license_id", "application_created_date", "predicted_days")
    shifted_df = licenses_df.withColumn("date_issued", shifted_date)
    assert to_multiset(predict_delays(shifted_df), *columns) == to_multiset(
        predict_delays(licenses_df), *columns
    )


def test_each_location_is_assigned_to_nearest_centroid(spark, data_dir):
    result = queries.business_district_clusters(spark, data_dir).collect()
    accounts_by_location = {
        location: {row["account_number"] for row in rows}
        for location, rows in group_rows_by_location(data_dir).items()
    }
    assert Counter(row[:3] for row in result) == Counter(
        (*location, len(accounts))
        for location, accounts in accounts_by_location.items()
    )
    centroids = {row[3:] for row in result}
    assert len(centroids) == len({row.cluster for row in result}) and {
        row.cluster for row in result
    } <= set(range(20))
    for row in result:
        assert (
            math.dist(row[:2], row[4:])
            <= min(math.dist(row[:2], centroid[1:]) for centroid in centroids) + 1e-12
        )


def test_district_clusters_are_compact_and_converged(spark, sample_dir):
    result = np.array(queries.business_district_clusters(spark, sample_dir).collect())
    locations = result[:, :2]
    clusters = result[:, 3]
    centroids = result[:, 4:]
    cost = np.sum((locations - centroids) ** 2)
    sizes = Counter(clusters)
    cost_at_means = sum(
        np.var(locations[clusters == cluster_id], axis=0).sum() * size
        for cluster_id, size in sizes.items()
    )
    assert cost <= 0.08 * np.sum((locations - locations.mean(axis=0)) ** 2)
    assert cost_at_means > 0.97 * cost


def test_each_location_is_a_centroid_when_fewer_locations_than_clusters(spark):
    rows = [
        ("7", 38.0, -101.0),
        ("8", 38.0, -101.0),
        ("7", 39.5, -101.0),
        ("7", 0.0, 0.0),
        ("7", math.nan, 1.0),
    ]
    districts_df = cluster_districts(
        create_df(
            spark, "account_number string, latitude double, longitude double", *rows
        )
    )
    assert to_multiset(districts_df.drop("cluster")) == Counter(
        [(38.0, -101.0, 2, 38.0, -101.0), (39.5, -101.0, 1, 39.5, -101.0)]
    )
