"""Exact token counting without storing token ids.

Texts are split at boundaries that no token can span: before a single space or newline between two
non-whitespace characters. Chunks are encoded in batches of similar byte size to limit tokenizer
memory use. Most chunks are recurring words, so each task caches counts and encodes only cache misses.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditforge.llm.batches import Columns, as_text, slice_by_size, map_texts
from creditforge.llm.words import RaggedArray, classify_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TEXT_BATCH_BYTES = 1 << 22
ENCODE_BATCH_BYTES = 1 << 18
MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 64

_SPACES = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]
_MAY_END_SPACE = bytes(
    any(space[-1] == byte for space in _SPACES) for byte in range(256)
)
_MAY_START_SPACE = bytes(
    any(space[0] == byte for space in _SPACES) for byte in range(256)
)
# Separator sets in order of preference. Each is checked on a probe text that exposes unsafe splits.
_SEPARATORS = b" \n", b" ", b""
_PROBE_TEXT = "It's one of the 1,234 ways  to cut\n a text : in two.\nOr\nten . New York <s> é:\nü"

# Returns the token count for each text.
Encoder = Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    ``vocabulary`` is a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file, and defaults
    to the byte-level BPE in ``$TOKENIZER_DIR``. It is read only on the driver. No special tokens
    are added, and truncation and padding are disabled; special-token strings within a text are
    counted as the library counts them. Null or empty text has 0 bytes and 0 tokens. Null ids and
    duplicate rows are preserved.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"a vocabulary must end in {' or '.join(_LOADERS)}, unlike {path}"
        )
    counter = _TokenCounter(
        path.suffix, docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    )
    texts = docs.select(col(id_column).alias("id"), as_text(text_column))
    counts = map_texts(
        texts, counter, "n_bytes bigint, n_tokens bigint", TEXT_BATCH_BYTES
    )
    return counts.withColumnRenamed("id", id_column)


def split_at_safe_boundaries(
    texts: pa.Array, separators: bytes = b" "
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each isolated separator. An empty text produces no chunks.

    Returns the chunks and their offsets: the index of each text's first chunk, plus an end offset.
    """
    raw = RaggedArray.of_bytes(texts)
    data = raw.values
    is_boundary = np.zeros(len(raw.values) + 1, bool)
    next_to_space = classify_bytes(data[:-2], _MAY_END_SPACE) | classify_bytes(
        data[2:], _MAY_START_SPACE
    )
    is_separator = bytes(byte in separators for byte in range(256))
    is_boundary[1:-2] = classify_bytes(data[1:-1], is_separator) & ~next_to_space
    # Don't split before a text's last byte: the byte after it belongs to the next text.
    is_boundary[raw.bounds - 1] = False
    is_boundary[raw.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return chunks, offsets.searchsorted(raw.bounds)


class _TokenCounter:
    """Per-task token counter that loads the vocabulary lazily on first use."""

    def __init__(self, suffix: str, vocabulary: Broadcast) -> None:
        self._suffix = suffix
        self._vocabulary = vocabulary
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> Columns:
        return pc.binary_length(texts), self._count_pieces(texts, self._separators)

    @cached_property
    def _encode(self) -> Encoder:
        return _LOADERS[self._suffix](self._vocabulary.value)

    @cached_property
    def _separators(self) -> bytes:
        """Select the first safe separator set. Texts are not split if tokens can span spaces."""
        probe = pa.array([_PROBE_TEXT])
        expected = self._encode([_PROBE_TEXT])
        return next(
            seps
            for seps in _SEPARATORS
            if self._count_pieces(probe, seps).tolist() == expected
        )

    def _count_pieces(self, texts: pa.Array, separators: bytes) -> np.ndarray:
        chunks, bounds = split_at_safe_boundaries(texts, separators)
        if self._suffix == ".model":
            # SentencePiece prepends a space to its input, so strip the separator left by the split.
            is_first = np.isin(np.arange(len(chunks)), bounds)
            chunks = pc.if_else(is_first, chunks, pc.utf8_slice_codeunits(chunks, 1))
        dict_encoded = chunks.dictionary_encode()
        lengths = self._lengths(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return RaggedArray(lengths[dict_encoded.indices.to_numpy()], bounds).sums()

    def _lengths(self, chunks: list[str]) -> np.ndarray:
        if len(self._known) > MAX_CACHED_CHUNKS:
            self._known.clear()
        lengths = np.array([self._known.get(chunk, -1) for chunk in chunks], np.int64)
        miss_indices = np.flatnonzero(lengths < 0)
        uncached = [chunks[index] for index in miss_indices.tolist()]
        for batch in slice_by_size(
            [len(chunk.encode()) for chunk in uncached], ENCODE_BATCH_BYTES
        ):
            lengths[miss_indices[batch]] = counts = self._encode(uncached[batch])
            entries = zip(uncached[batch], counts, strict=True)
            self._known.update(
                item for item in entries if len(item[0]) <= _MAX_CACHED_CHUNK_LENGTH
            )
        return lengths


def _load_tokenizers_encoder(vocabulary: bytes) -> Encoder:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    # Spark allocates one core per task; by default the library starts a thread per visible core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return encode


def _load_sentencepiece_encoder(vocabulary: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


_LOADERS = {".json": _load_tokenizers_encoder, ".model": _load_sentencepiece_encoder}
