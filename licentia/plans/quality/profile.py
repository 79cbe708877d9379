"""Column profiles of the cleaned and merged datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from licentia.functions.columns import column
from licentia.model import ACCOUNT, CLEAN_LICENSES, CLEAN_OWNERS, MERGED
from licentia.operators.joins import skew_join, union_by_name
from licentia.operators.profiling import unit_weights, profile_cells, to_weighted_cells


def profile_datasets(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Profile nulls, blanks, distinct values and maximum length for each column of both datasets and their merge.

    The merged dataset is never built. Each value is instead weighted by how many times the merge would
    repeat its row, derived from the account's row count on the other side of the join.
    """
    shared_cols = [
        name for name in licenses.columns if name in owners.columns and name != ACCOUNT
    ]
    owner_counts = owners.groupBy(ACCOUNT).agg(count("*").alias("partners"))
    license_counts = licenses.groupBy(ACCOUNT).agg(
        count("*").alias("partners"),
        *(
            count_if(column(name).isNull()).alias(f"gaps in {name}")
            for name in shared_cols
        ),
    )

    match_count = col("partners")
    license_weights = dict.fromkeys(
        [None, *licenses.columns], coalesce(match_count, lit(1))
    )
    owner_weights = {name: match_count for name in owners.columns if name != ACCOUNT}
    owner_weights |= {name: column(f"gaps in {name}") for name in shared_cols}
    cells = union_by_name(
        to_weighted_cells(
            skew_join(licenses, owner_counts, [ACCOUNT], "left"),
            {CLEAN_LICENSES: unit_weights(licenses), MERGED: license_weights},
        ),
        to_weighted_cells(
            skew_join(owners, license_counts, [ACCOUNT], "left"),
            {CLEAN_OWNERS: unit_weights(owners), MERGED: owner_weights},
        ),
    )
    merged_dtypes = list(dict(owners.dtypes + licenses.dtypes).items())
    return profile_cells(
        cells,
        {
            CLEAN_OWNERS: owners.dtypes,
            CLEAN_LICENSES: licenses.dtypes,
            MERGED: merged_dtypes,
        },
    )
