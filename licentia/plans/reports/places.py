"""Geospatial reports on licensed businesses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from licentia.functions.geo import is_valid_coordinate
from licentia.model import ACCOUNT
from licentia.operators.nearest import with_nearest_competitor_distance
from licentia.sources.scratch import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")


def filter_valid_coordinates(licenses: DataFrame) -> DataFrame:
    """Return rows with a valid latitude and longitude."""
    return licenses.filter(is_valid_coordinate(col("latitude"), col("longitude")))


def compute_competitor_distances(
    licenses: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Compute each site's distance to its nearest competitor within ``radius_m`` metres, if any.

    A competitor is a site with the same license type and a different account.
    """
    sites = (
        filter_valid_coordinates(licenses)
        .filter((col(ACCOUNT) != "") & (col("license_description") != ""))
        .select(ACCOUNT, "license_description", *COORDINATE_COLUMNS)
        .distinct()
    )
    return with_nearest_competitor_distance(
        materialize(sites, "sites"), "license_description", ACCOUNT, radius_m
    )
