"""Vectorised byte, word and n-gram operations on batches of text, using flat NumPy arrays.

Words and n-grams are represented by 64-bit hashes that are deterministic across processes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Lookup tables marking which byte values belong to a word. Non-ASCII bytes always do.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# SplitMix64 constants.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, one per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy byte view of non-null strings or binary values."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Create a ragged array from a numeric Arrow list array."""
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), bounds - bounds[0])

    @classmethod
    def counting(cls, sizes: np.ndarray) -> RaggedArray:
        """Create one row containing ``range(size)`` for each size."""
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return cls(np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self, indices: np.ndarray) -> np.ndarray:
        """Map flat indices into ``values`` to row indices."""
        return self.bounds.searchsorted(indices, "right") - 1

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values in each row with a flat boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], indices.searchsorted(self.bounds))

    def sums(self) -> np.ndarray:
        """Sum the integers in each row."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.bounds]
        )

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert rows of hashes to an Arrow list array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(self.bounds, self.values.view(np.int64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def odd_constants(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO) | 1


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def word_spans(
    texts: RaggedArray, word_bytes: bytes = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and end offsets of each text's words in ``texts.values``."""
    in_word = np.pad(classify_bytes(texts.values, word_bytes), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return RaggedArray(starts, starts.searchsorted(texts.bounds)), ends


def word_hashes(texts: RaggedArray, word_bytes: bytes = NOT_SPACE) -> RaggedArray:
    """Hash the words of each text in order, processing each word in 8-byte chunks."""
    starts, ends = word_spans(texts, word_bytes)
    uint64_windows = np.ndarray(
        len(texts.values), "<u8", np.pad(texts.values, (0, 8)), 0, (1,)
    )
    n_chunks = (ends - starts.values + 7) >> 3
    chunk_indices = RaggedArray.counting(n_chunks)
    offsets = np.repeat(starts.values, n_chunks) + 8 * chunk_indices.values
    bytes_left = (np.repeat(ends, n_chunks) - offsets).view(np.uint64)
    chunks = uint64_windows[offsets] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = RaggedArray(
        mix64(chunks + bytes_left * _GOLDEN_RATIO), chunk_indices.bounds
    ).sums()
    return RaggedArray(hashes, starts.bounds)


def ngram_hashes(words: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Hash the word n-grams of each text in order.

    A text with fewer than ``n`` words yields none, or one hash of all its words if ``keep_short``.
    """
    sizes = words.sizes
    words_left = np.repeat(words.bounds[1:], sizes) - np.arange(len(words.values))
    hashes = words.values.copy()
    for shift, multiplier in enumerate(odd_constants(n - 1), 1):
        hashes[:-shift] += (
            words.values[shift:] * multiplier * (words_left[:-shift] > shift)
        )
    min_words = np.repeat(np.minimum(sizes, n), sizes) if keep_short else n
    return RaggedArray(mix64(hashes), words.bounds).where(words_left >= min_words)


def skip_gram_hashes(words: RaggedArray, n: int) -> RaggedArray:
    """Hash ``n`` skip-grams per word, each covering the word and all but one of the next ``n``.

    The first skips the last word, giving the plain n-gram; each subsequent one skips one position
    earlier. The same word sequence has the same hash regardless of the skipped position. Skip-grams
    that extend past the end of the text hash to 0.
    """
    n_words = len(words.values)
    padded = np.pad(words.values, (0, n))
    words_left = np.repeat(words.bounds[1:], words.sizes) - np.arange(n_words)
    terms = [padded * multiplier for multiplier in odd_constants(n)]
    hashes = np.empty((n_words, n), np.uint64)
    for variant in range(n):
        shifts = [shift for shift in range(n + 1) if shift != n - variant]
        total = sum(term[shift : shift + n_words] for term, shift in zip(terms, shifts))
        hashes[:, variant] = mix64(total) * (words_left > shifts[-1])
    return RaggedArray(hashes.ravel(), words.bounds * n)
