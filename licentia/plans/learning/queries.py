"""Model training and scoring queries over the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from licentia.plans.learning.delays import predict_delays
from licentia.plans.learning.districts import cluster_districts
from licentia.plans.learning.renewals import predict_renewals
from licentia.plans.learning.wards import impute_wards
from licentia.plans.registry.inputs import read_licenses_with_duplicates


def ward_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each location's ward from its coordinates, to impute missing wards."""
    return impute_wards(read_licenses_with_duplicates(spark, data_dir))


def renewal_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the renewal probability of each term that ends in 2023 or later."""
    return predict_renewals(read_licenses_with_duplicates(spark, data_dir))


def issue_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the processing time, in days, of each application issued in 2023 or later."""
    return predict_delays(read_licenses_with_duplicates(spark, data_dir))


def business_district_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the locations of licensed businesses into at most 20 commercial districts."""
    return cluster_districts(read_licenses_with_duplicates(spark, data_dir))
