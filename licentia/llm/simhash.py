"""Near-duplicate detection using SimHash fingerprints and vantage-point tree search."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, col, first, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from licentia.llm.vantage_trees import find_hamming_edges
from licentia.llm.words import text_or_empty
from licentia.operators.graph import connected_components
from licentia.operators.joins import skew_join, union_by_name
from licentia.sources.scratch import materialize

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return a non-null text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces, duplicates
    included. A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, n_trees: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts are read once
    and never shuffled, and fingerprints are deduplicated before comparison. ``n_trees``
    (see :mod:`licentia.llm.vantage_trees`) affects performance but never the result.

    Null and empty texts have fingerprint 0 and are matched as usual. Each input row, including duplicates,
    produces one output row, and sharing an id does not connect rows. ``component_id`` is null only if
    all ids in the group are null. Other columns are ignored, and empty input produces no rows.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    grouped = skew_join(
        fingerprinted,
        _find_group_representatives(fingerprinted, max_distance, n_trees).drop(
            "identity"
        ),
        ["fingerprint"],
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, n_trees: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by lowest text hash, then arbitrarily.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance, n_trees
    )
    keep_flags = representatives.filter(col("identity") == col("leader")).select(
        "identity", lit(True).alias("stays")
    )
    # A single groupBy deduplicates rows and attaches the keep flags, so the texts are shuffled only once.
    grouped = union_by_name(
        docs.select(_document_key(), struct("*").alias("row")), keep_flags
    ).groupBy("identity")
    flagged = grouped.agg(
        first("row", ignorenulls=True).alias("row"), bool_or("stays").alias("stays")
    )
    return flagged.filter("stays").select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _document_key() -> Column:
    """Return a composite key that identifies a document and sorts preferred representatives first."""
    doc_id = col("doc_id")
    fields = (
        doc_id.isNull().alias("null_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    return materialize(docs.select(_document_key(), fingerprint), "fingerprints")


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int, n_trees: int
) -> DataFrame:
    """Map each ``fingerprint`` to its smallest document key (``identity``) and group representative (``leader``)."""
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("identity")),
        "distinct",
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, n_trees)
    ).toDF("fingerprint", "component")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left"), "members"
    )
    connected, isolated = (
        members.filter(col("component").isNull() == is_isolated)
        for is_isolated in (False, True)
    )
    representatives = connected.groupBy("component").agg(
        F.min("identity").alias("leader")
    )
    assigned = skew_join(connected, representatives, ["component"]).unionByName(
        isolated.withColumn("leader", col("identity"))
    )
    return assigned.drop("component")
