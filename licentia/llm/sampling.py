"""Bounded samples for fitting small models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes: a uniform sample independent of partitioning.

    A prefilter keeps about twice that many rows, so the final sort stays small regardless of table size.
    """
    hash_range = 1 << 53
    key_hash = pmod(xxhash64(lit("sample"), *keys), lit(hash_range))
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction * hash_range).orderBy(key_hash).limit(limit)
