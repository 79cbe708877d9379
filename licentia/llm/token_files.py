"""Store a corpus's token ids as binary files of patched frame-of-reference (PFOR) blocks, in ``doc_id`` order.

Each file contains its blocks (see :mod:`licentia.llm.pfor`), an index of block offsets plus the end offset,
a document table, and a footer with the block and document counts. A Parquet ``manifest`` beside the files
lists each file's global token offset. It is written last, so only complete corpora can be read.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length

from licentia.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from licentia.llm.tokenizing import TextEncoder
from licentia.llm.words import text_or_empty
from licentia.operators.ordering import sort_globally
from licentia.sources.filesystem import Location, join_path

_MAGIC = b"PFORIDS1"
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("null_id", "?"), ("n_tokens", "<i8")])
_OFFSET_DTYPE = np.dtype("<i8")
# Number of text bytes or token ids a task processes at a time. Longer documents are never split.
_CHUNK_SIZE = 1 << 20


def write_token_files(
    docs: DataFrame,
    root: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    text_bytes_per_file: int = 128 << 20,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ``doc_id`` order to the new directory ``root``.

    Each task writes one file, averaging at most ``text_bytes_per_file`` bytes of input text, and every core
    gets the same number of files. Larger tasks are more efficient because each encodes a word only once.

    Null or empty text produces only ``end_id``. Null ids sort first, rows with the same id are ordered
    by text checksum, and duplicate rows are all written. Other columns are ignored, and empty input
    produces an empty manifest. Files are renamed into place only when complete, and a retried task
    writes identical bytes, so the write tolerates executor loss. ``root`` must be on a filesystem
    that PyArrow can access from the executors.
    """
    output_dir = Location(docs.sparkSession, root)
    if output_dir.names():
        raise FileExistsError(f"{root} is not empty")
    output_dir.make_folder()
    uri = output_dir.uri()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"part-{partition_id:06d}.pfor"
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.{filename}.{uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            n_tokens = _write_file(
                stream,
                _tokenize_batches(
                    chain([first_batch], batches), tokenizer_json, end_id
                ),
                percentile,
            )
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"part": [partition_id], "file": [filename], "n_tokens": [n_tokens]}
        )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    cores = docs.sparkSession.sparkContext.defaultParallelism
    files_per_core = math.ceil((total_bytes or 1) / text_bytes_per_file / cores)
    sorted_texts = sort_globally(
        texts, "doc_id", crc32("text"), partitions=files_per_core * cores
    )
    manifest = sorted_texts.mapInArrow(
        write_partition, "part long, file string, n_tokens long"
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(join_path(root, "manifest"))


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and ``file``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    uri = Location(spark, root).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                for batch in TokenFile(source).documents(entry["start"]):
                    yield batch.append_column(
                        "file", pa.repeat(entry["file"], len(batch))
                    )

    manifest = spark.read.parquet(join_path(root, "manifest"))
    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "part")
    return partitioned_manifest.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary, file string"
    )


class TokenFile:
    """Random-access reader for an open token file. Only the requested blocks are read."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_DTYPE.itemsize
        footer = (
            self._read(footer_offset, _FOOTER_DTYPE, 1)[0]
            if footer_offset >= 0
            else None
        )
        if footer is None or footer["magic"] != _MAGIC:
            raise ValueError("not a complete token file")
        table_offset = footer_offset - footer["documents"] * _DOCUMENT_DTYPE.itemsize
        self._documents = self._read(table_offset, _DOCUMENT_DTYPE, footer["documents"])
        n_offsets = footer["blocks"] + 1
        self._block_starts = self._read(
            table_offset - n_offsets * _OFFSET_DTYPE.itemsize, _OFFSET_DTYPE, n_offsets
        )
        self._bounds = np.concatenate([[0], np.cumsum(self._documents["n_tokens"])])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in the range ``[start, stop)``."""
        if not 0 <= start <= stop <= self._bounds[-1]:
            raise IndexError(f"ids {start} to {stop} of {self._bounds[-1]}")
        offsets = self._block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = self._read(offsets[0], np.dtype(np.uint8), offsets[-1] - offsets[0])
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents in order as record batches."""
        for start, stop in _steps(self._documents["n_tokens"]):
            table = self._documents[start:stop]
            bounds = self._bounds[start : stop + 1]
            ids_per_doc = np.split(
                self.ids(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        table["doc_id"].copy(), mask=table["null_id"].copy()
                    ),
                    "start": bounds[:-1] + token_offset,
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(
                        [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
                    ),
                }
            )

    def _read(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )


def _steps(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose sizes sum to about ``_CHUNK_SIZE``."""
    return pairwise(
        [
            *np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_SIZE, prepend=-1)),
            len(sizes),
        ]
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of the document table, each with its documents' token ids."""
    encoder = TextEncoder(tokenizer_json)
    for batch in batches:
        for start, stop in _steps(pc.binary_length(batch["text"]).to_numpy()):
            rows = batch[start:stop]
            ids, end_offsets = encoder.encode(rows["text"])
            table = np.empty(len(rows), _DOCUMENT_DTYPE)
            table["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
            table["null_id"] = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
            table["n_tokens"] = np.diff(end_offsets, prepend=0) + 1
            yield table, np.insert(ids, end_offsets, end_id)


def _write_file(
    stream: pa.NativeFile, chunks: Iterable[tuple[np.ndarray, ...]], percentile: float
) -> int:
    """Stream the encoded blocks, then write the block index, document table and footer. Return the token count."""
    tables = []
    block_sizes = []
    buffered_ids = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = encode_blocks(ids, percentile)
        stream.write(data)
        block_sizes.append(sizes)

    for table, ids in chunks:
        tables.append(table)
        ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(buffered_ids)

    documents = np.concatenate(tables)
    block_starts = np.cumsum(np.concatenate([[0], *block_sizes])).astype(_OFFSET_DTYPE)
    for section in (
        block_starts,
        documents,
        np.array([(len(block_starts) - 1, len(documents), _MAGIC)], _FOOTER_DTYPE),
    ):
        stream.write(section.tobytes())
    return int(documents["n_tokens"].sum())
