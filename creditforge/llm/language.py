"""Language identification with a byte-level convolutional network.

Each text is split into overlapping fixed-length windows that cover it fully. The network classifies
the windows in batches, and their probabilities are averaged, weighted by the bytes each contributes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, xxhash64

from creditforge.llm.batches import Columns, as_text, explode_texts, map_texts
from creditforge.llm.byte_network import PADDING, ByteNetwork, NetworkSettings, train
from creditforge.llm.documents import select_keyed_texts
from creditforge.llm.sampling import bounded_sample
from creditforge.llm.words import RaggedArray

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class SamplingSettings:
    """Limits on the training sample, independent of the size of the labelled corpus.

    Documents are sampled by hash, up to ``docs_per_language`` per language and, round-robin across
    languages, ``max_docs`` in total. Each yields up to ``windows_per_doc`` evenly spaced windows.
    """

    docs_per_language: int = 1_000
    max_docs: int = 50_000
    windows_per_doc: int = 16


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    settings: NetworkSettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sampling: SamplingSettings = SamplingSettings(),
        settings: NetworkSettings = NetworkSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageModel:
        """Train on labelled documents that contain a letter. Duplicate rows count once."""
        language = col(language_column).cast("string").alias("language")
        labelled = select_keyed_texts(docs, id_column, text_column, language)
        labelled = labelled.where(
            isnotnull("language") & col("text").rlike(_LETTER_PATTERN)
        )
        examples = _sample_training_windows(labelled, sampling, settings)
        if not examples.num_rows:
            return cls((), None, settings)
        labels = examples["language"].combine_chunks().dictionary_encode()
        windows = RaggedArray.of_bytes(examples["window"].combine_chunks()).values
        network = train(
            windows.reshape(-1, settings.window), labels.indices.to_numpy(), settings
        )
        return cls(tuple(labels.dictionary.to_pylist()), network, settings)

    def predict(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, most likely language ``lang_pred`` and its probability ``score``.

        Prediction uses only the text and needs no shuffle. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the model is untrained. Ties go to the language
        whose name sorts first. Null ids and duplicate rows are preserved.
        """
        texts = docs.select(col(id_column).alias("id"), as_text(text_column))
        # A bound method would ship its class to the executors, with non-serializable training code.
        predict_fn = partial(
            _predict_batch, self.languages, self.network, self.settings
        )
        predictions = map_texts(texts, predict_fn, "lang_pred string, score double")
        return predictions.withColumnRenamed("id", id_column)


def _predict_batch(
    languages: tuple[str, ...],
    network: ByteNetwork | None,
    settings: NetworkSettings,
    texts: pa.Array,
) -> Columns:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
    if network and len(valid_indices):
        text_bytes = RaggedArray.of_bytes(texts.take(valid_indices))
        stride = settings.stride
        window_indices = RaggedArray.counting(-(-text_bytes.sizes // stride))
        text_indices = np.repeat(np.arange(len(text_bytes)), window_indices.sizes)
        offsets = window_indices.values * stride
        windows = _extract_windows(text_bytes, text_indices, offsets, settings.window)
        weights = (
            np.minimum(text_bytes.sizes[text_indices] - offsets, stride)
            / text_bytes.sizes[text_indices]
        )
        weighted_probs = network.probabilities(windows) * weights[:, None]
        mean_probs = np.add.reduceat(weighted_probs, window_indices.bounds[:-1])
        labels[valid_indices] = np.array(languages, object)[mean_probs.argmax(axis=1)]
        # Round because, in single precision, later digits vary with a window's batch position.
        scores[valid_indices] = mean_probs.max(axis=1).round(4)
    return labels, scores


def _sample_training_windows(
    labelled: DataFrame, sampling: SamplingSettings, settings: NetworkSettings
) -> pa.Table:
    """Sample distinct (``language``, byte ``window``) pairs, sorted by both columns."""

    def sample_windows(texts: pa.Array) -> Columns:
        text_bytes = RaggedArray.of_bytes(texts)
        counts = (text_bytes.sizes // settings.window).clip(1, sampling.windows_per_doc)
        text_indices = np.repeat(np.arange(len(text_bytes)), counts)
        offsets = (
            RaggedArray.counting(counts).values
            * text_bytes.sizes[text_indices]
            // counts[text_indices]
        )
        return text_indices, [
            row.tobytes()
            for row in _extract_windows(
                text_bytes, text_indices, offsets, settings.window
            )
        ]

    sample_key = xxhash64("key", "language")
    limits = (sampling.docs_per_language, sampling.max_docs)
    sampled = bounded_sample(labelled, sample_key, col("language"), *limits).drop("key")
    windows = explode_texts(sampled, sample_windows, "window binary").distinct()
    return windows.toArrow().sort_by(
        [("language", "ascending"), ("window", "ascending")]
    )


def _extract_windows(
    texts: RaggedArray, text_indices: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return one byte window per (text index, offset) pair, padded past the end of the text."""
    all_windows = sliding_window_view(np.pad(texts.values, (0, length)), length)
    windows = all_windows[texts.bounds[text_indices] + offsets]
    windows[np.arange(length) >= (texts.sizes[text_indices] - offsets)[:, None]] = (
        PADDING
    )
    return windows
