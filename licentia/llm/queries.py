"""Queries that run each corpus operator with its production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, octet_length

from licentia.llm.chat import rotate_perspectives
from licentia.llm.decontamination import find_contamination
from licentia.llm.html_extraction import extract_main_text, fit_block_tree, label_blocks
from licentia.llm.html_layouts import generate_labelled_pages
from licentia.llm.license_scan import scan_licenses
from licentia.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    with_copy_counts,
)
from licentia.llm.quality_classifier import fit_quality_model, quality_score
from licentia.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    compute_ablations,
    apply_policy,
    write_ledger,
)
from licentia.llm.sharding import assign_shards
from licentia.llm.simhash import find_near_duplicate_groups
from licentia.llm.token_files import read_token_files, write_token_files
from licentia.llm.trees import Forest
from licentia.llm.words import text_or_empty
from licentia.sources.filesystem import join_path
from licentia.sources.scratch import materialize, scratch_path
from licentia.sources.tables import read_table, repartition_small_scan

SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    records = to_shard_records(read_table(spark, data_dir, "documents"))
    # A range sort scans its input twice, so materialize the records without their text first.
    return assign_production_shards(
        materialize(records.select("doc_id", "size", "text_crc32"), "records")
    )


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, then read them back and return each one's position and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    root = output or scratch_path(spark, "tokens")
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        read_table(spark, data_dir, "documents"), root, str(tokenizer_path), END_ID
    )
    return read_token_files(spark, root).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on 75% of the labels; the rest are held out."""
    docs = _documents(spark, data_dir)
    score = quality_score(fit_production_quality_model(docs, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``ledger`` and the current policy's ``ablations``, and return the ledger with the policy results."""
    root = output or scratch_path(spark, "quality-rules")
    ledger = write_ledger(_documents(spark, data_dir), join_path(root, "ledger"))
    compute_ablations(ledger, PROSE_POLICY).write.parquet(join_path(root, "ablations"))
    evaluated = apply_policy(
        ledger.withColumn("base_failed", ~BASE_POLICY.keeps(col("failure_bits"))),
        PROSE_POLICY,
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items in each document, with their distance and position."""
    return find_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    tree = fit_block_tree(label_blocks(generate_labelled_pages(spark)))
    extracted = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages")), tree
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    sizes = compute_document_sizes(_documents(spark, data_dir))
    mixed = with_copy_counts(sizes, plan_production_mix(sizes)).withColumn(
        "taken", col("size") * col("copies")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document."""
    return scan_licenses(_documents(spark, data_dir))


def fit_production_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    """Fit a quality model on ``docs`` using the labels in ``data_dir`` that are not held out."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def plan_production_mix(sizes: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 3, 1, 2, a target of 150% of all words and at most 2 epochs per source."""
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def to_shard_records(docs: DataFrame) -> DataFrame:
    """Add each document's shard record ``size`` in bytes and its ``text_crc32`` checksum."""
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "text_crc32": crc32(text_or_empty())})


def assign_production_shards(records: DataFrame) -> DataFrame:
    """Assign records to 24 shards balanced by row count (``law`` is ``"rows"``).

    ``grown_shard`` is always null because the key alone does not determine the shard.
    """
    sharded = assign_shards(records.withColumn("law", lit("rows")), SHARDS)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
