"""Helpers for building small test corpora. All texts, chat turns and pages are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from licentia.llm.words import normalize_terms
from licentia.statements import load_statements
from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row number _origin _range position place column_0 size weight target copies draw identity leader fingerprint "
    "quality score words lines windows matches message messages part participant count start text_hash a.b"
).split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no passage in common."""
    random = Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zü".split()
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    tokens = (
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    )
    text = "".join(token + random.choice(separators) for token in tokens)
    return text.strip().capitalize()


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c ", None),
        (4, prose(4, 40_000), "b"),
        (5, "Ünï 😀 漢字かな no split \x00 İß <|endoftext|>  it's\n\n  done ", "é"),
        (6, "one", "B"),
        (7, "spam " * 3_000, "b"),
        (8, prose(8), "a"),
        (8, prose(8), "a"),
        (9, prose(9), "a"),
        (9, prose(10), "b"),
        (None, prose(11), None),
        (-12, "a b\nc d\n\na b\n \n \na b \nc d", "\U0001f600"),
        (13, "x" * 5_000, "￮"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of doc_id, text and an optional source."""
    return create_df(spark, SCHEMAS["documents"], *((*row, None)[:3] for row in rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table to a directory as Parquet. Tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def read_document_terms(data_dir: str) -> list[tuple[int, str]]:
    """Return each stored document's ID and normalized text, padded so every term is surrounded by spaces."""
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    return [(doc_id, f" {normalize_terms(text or '')} ") for doc_id, text in rows]


def run_reference_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the corpus tables in data_dir."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(conn.sql(load_statements()[statement_name]).arrow())
