"""Tokenize Arrow string arrays with the ``tokenizers`` library inside a Spark task."""

import os
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

# An encoder stops caching new segments at this memory limit, which includes Python's per-entry overhead.
_MEMORY_BYTES, _OVERHEAD_BYTES = 96 << 20, 140
# Number of segments passed to the tokenizer per call.
_ENCODE_BATCH_SIZE = 256
_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)


class TextEncoder:
    """An encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    distinct segment is encoded once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_word_splitting(self._tokenizer)
        self._known, self._known_bytes = {}, 0

        added_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        punctuation = set(string.punctuation).difference(*added_tokens.values())
        self._is_mark = np.isin(np.arange(256), list(map(ord, punctuation)))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(content.encode()) for content in added_tokens.values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's end offset. Texts must not be null."""
        if not self._by_piece:
            ids = [self._library_ids([text]) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
                list(map(len, ids))
            )
        segments, text_ends = self._cut(texts.cast(pa.large_string()))
        dict_encoded = pc.dictionary_encode(segments)
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.LargeListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.uint32)
        ).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_ends]

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments and return them with the cumulative segment count at the end of each text.

        Only ASCII characters determine boundaries. Splits occur between a visible character and whitespace, and
        between a letter or digit and punctuation. A word includes its leading space, but not a leading line feed.
        """
        _, offsets, data = texts.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        codes = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
        is_visible = (codes > 0x20) & (codes < 0x7F)
        is_newline = codes == 0x0A
        is_alnum = _ALPHANUMERIC[codes]
        is_whitespace = is_newline | (codes == 0x20)
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[text_offsets - text_offsets[0]] = True
        is_boundary[:-2] |= is_whitespace[:-1] & is_alnum[1:] & ~is_boundary[1:-1]
        is_boundary[1:-1] |= (
            is_visible[:-1] & is_whitespace[1:]
            | is_alnum[:-1] & self._is_mark[codes[1:]]
            | is_newline[:-1] & is_alnum[1:]
        )
        split_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
        segments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), data
        )
        return segments, np.searchsorted(split_offsets, text_offsets[1:])

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        """Return each segment's token ids as bytes. Cache misses are encoded in batches, then split by byte length."""
        packed = list(map(self._known.get, segments))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached = [segments[index] for index in miss_indices]
        batches = (
            uncached[offset : offset + _ENCODE_BATCH_SIZE]
            for offset in range(0, len(uncached), _ENCODE_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._library_ids, batches)), np.uint32
        )
        sizes = [len(segment.encode()) for segment in uncached]
        end_offsets = 4 * np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        data = ids.tobytes()
        for index, (start, end) in zip(
            miss_indices, pairwise([0, *end_offsets.tolist()]), strict=True
        ):
            packed[index] = data[start:end]
        if self._known_bytes < _MEMORY_BYTES:
            self._known.update(
                zip(uncached, map(packed.__getitem__, miss_indices), strict=True)
            )
            self._known_bytes += (
                sum(sizes) + len(data) + _OVERHEAD_BYTES * len(uncached)
            )
        return packed

    def _library_ids(self, segments: list[str]) -> list[int]:
        """Encode each segment independently and return the concatenated token ids."""
        return self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether tokens cover every input byte and a word encodes the same in isolation as in context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.split() == [token.content] and not token.content[0].isalnum()
            for token in added_tokens
        )
    )
