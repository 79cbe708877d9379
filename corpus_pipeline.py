"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the previous stage's output and the input table directory. All stages but the last
preserve the input schema. See each stage's operator for how it handles nulls, duplicate rows, extra
columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from licentia.llm import queries
from licentia.llm.decontamination import drop_contaminated
from licentia.llm.mixing import compute_document_sizes, mix
from licentia.llm.quality_classifier import quality_score
from licentia.llm.simhash import drop_near_duplicates
from licentia.sources.scratch import materialize
from licentia.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose classifier score meets the quality threshold."""
    return docs.filter(
        quality_score(queries.fit_production_quality_model(docs, sf_dir))
        >= queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each near-duplicate cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixing plan."""
    return mix(docs, queries.plan_production_mix(compute_document_sizes(docs)))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents with their size, checksum, ``shard`` and ``slot``. Each copy gets its own slot."""
    return queries.assign_production_shards(queries.to_shard_records(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
