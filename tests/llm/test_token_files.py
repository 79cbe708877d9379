"""Tests that packed token IDs round-trip losslessly and match whole-text tokenization."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from licentia.llm import tokenizing
from licentia.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from licentia.llm.queries import TOKENIZER_FILE, packed_token_ids
from licentia.llm.token_files import TokenFile, read_token_files, write_token_files
from licentia.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import settings

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　",
    "  ",
    "\n\n",
    "a",
    "é",
    "漢",
    "😀",
    "7",
    ".",
    "'s",
    "'",
    "<|endoftext|>",
]


def tokenizer_file(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@examples(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 300)), max_size=6),
    st.sampled_from([0, 50, 90, 100]),
    st.randoms(),
)
def test_block_encoding_round_trips(runs, percentile, rng):
    numpy_rng = np.random.default_rng(rng.getrandbits(32))
    segments = (
        numpy_rng.integers(1 << bit_width, size=count) for bit_width, count in runs
    )
    values = np.concatenate([[], *segments]).astype(np.uint32)
    encoded, block_sizes = encode_blocks(values, percentile)
    assert np.array_equal(
        decode_blocks(encoded, np.cumsum(block_sizes) - block_sizes)[: len(values)],
        values,
    )


def test_outlier_is_patched_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * (BLOCK_SIZE // 4), np.uint32)
    values[4] = 1000 + (0x1234 << 2)
    encoded, _ = encode_blocks(values)
    assert encoded.tobytes() == (1000).to_bytes(4, "little") + bytes(
        [2, 1, 2, *[0b11100100] * 64, 4, 0x34, 0x12]
    )


@examples(deadline=None, max_examples=1000)
@example(["\n\n", "a", "a\n\n<|endoftext|>"])
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_splitting_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, end_offsets[:-1])] == expected


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100)
    for text in map(prose, range(3)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_token_files_are_sorted_by_doc_id_and_support_random_access(spark, tmp_path):
    texts = [prose(doc_id, 200_000 if doc_id == 7 else 300) for doc_id in range(60)]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts))).repartition(
        5
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs_df, str(tmp_path), str(tokenizer_file()), end_id=2)
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected_ids = [
        token_id for text in texts for token_id in (*tokenizer.encode(text).ids, 2)
    ]

    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == list(range(60)) and len(
        {row.file for row in rows}
    ) > 1
    assert (
        np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == expected_ids
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    with pa.OSFile(str(tmp_path / rows[0].file)) as source:
        assert TokenFile(source).ids(250, 770).tolist() == expected_ids[250:770]
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(source.read_at(source.size() - 1, 0)))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), str(tokenizer_file()), end_id=2)


def test_query_checksums_match_reference_tokenizer(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    offset = 0
    rows = [
        (doc_id, text or "")
        for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], zlib.crc32(row[1].encode()))
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert (
        sorted(
            map(tuple, packed_token_ids(spark, corpus_dir).collect()),
            key=lambda row: row[1],
        )
        == expected
    )
