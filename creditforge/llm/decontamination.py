"""Detect exact and edited copies of benchmark items in training documents.

1. Count benchmark words across the corpus and select each item's low-probability n-grams as seeds.
   The frequency of the n-grams themselves is ignored, because an item that has leaked into a
   million documents must remain as detectable as any other.
2. Join documents to items on seeds. N-grams on both sides may skip one word, so a seed tolerates a
   substitution, insertion or deletion. A fixed-size bitmap filters out nearly all other n-grams
   before they leave the task.
3. Run word-level Smith-Waterman alignment only on ranges where enough of an item's seeds occur
   close together. Incidental hits scattered across a long document do not trigger an alignment.

Words are lowercased alphanumeric sequences, so matching ignores case, punctuation and layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    percent_rank,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from creditforge.llm.batches import (
    Columns,
    as_text,
    split_batches_by_bytes,
    map_batches,
    map_texts,
)
from creditforge.llm.documents import join_to_texts, select_keyed_texts, without
from creditforge.llm.words import (
    ALPHANUMERIC,
    RaggedArray,
    skip_gram_hashes,
    word_hashes,
    word_spans,
)
from creditforge.operators.joins import lookup_join
from creditforge.sources.workspace import materialize_scratch_table

# Alignment reward for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1
# Upper bound on passage words per item word in any alignment with a positive score.
_ALIGNMENT_WINDOW_FACTOR = 1 + MATCH // EDIT

# Assumed vocabulary size for add-one smoothing, so a small corpus cannot make a word look common.
_VOCABULARY_SIZE = 50_000
_BITS_PER_HASH, _MOST_BITS = 1 << 10, 1 << 26
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_ALIGNMENT_SCHEMA = "item_id bigint, score double, start bigint, end bigint"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a passage to a benchmark item.

    A passage matches if its alignment reaches ``min_score`` as a fraction of a perfect score, or
    the score of ``min_words`` consecutive matching words, which catches excerpts of long items.
    Only passages with at least ``min_seeds`` seed hits are aligned. Seeds are n-grams of
    ``seed_words`` words, contiguous or with one gap, whose probability is at most ``max_chance``.
    The rarest ``min_seed_share`` of the n-grams for each gap position are always seeds.
    """

    min_score: float = 0.5
    min_words: int = 13
    seed_words: int = 3
    min_seeds: int = 2
    max_chance: float = 1e-7
    min_seed_share: float = 0.5

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_score <= 1
            or min(self.min_words, self.seed_words, self.min_seeds) < 1
        ):
            raise ValueError(
                "min_score must be in (0, 1], and the counts must be positive"
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the best match in each document for each ``benchmark`` item (``item_id``, ``text``).

    Returns the document's id and ``key``, the integer ``item_id``, a ``score`` from 0 to 1, and
    the passage's ``start`` and ``end`` offsets in code points. Ties go to the first passage.

    Texts that are null, empty or shorter than a seed never match. Items with identical words are
    deduplicated, keeping the smallest id. Rows with a null id are still searched, and duplicate
    rows are reported once.
    """
    _, matches = _search(
        select_keyed_texts(docs, id_column, text_column), benchmark, settings
    )
    return matches.select(col("key.id").alias(id_column), "*")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag and number of matched items (``n_items``).

    ``item_id`` and ``score`` describe the best match, with ties broken by the smallest id. Clean
    documents have a null item and a score of 0. See :func:`find_benchmark_matches` for edge cases.
    """
    keys, matches = _search(
        select_keyed_texts(docs, id_column, text_column), benchmark, settings
    )
    best_matches = matches.groupBy("key").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
        F.max("score").alias("score"),
    )
    return keys.join(best_matches, "key", "left").select(
        col("key.id").alias(id_column),
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("score").alias("score"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    matches = find_benchmark_matches(docs, benchmark, settings, id_column, text_column)
    return without(docs, matches, id_column, text_column)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the item and the passage.

    The scoring matrix is filled row by row. The gap penalty is linear, so gaps within a row can be
    computed with a running maximum.
    """
    gap_costs = EDIT * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -EDIT), row[1:] - EDIT
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def _search(
    texts: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Run the matching pipeline and return every row's ``key`` and the matches."""
    items = materialize_scratch_table(
        _prepare_benchmark_items(benchmark, settings.seed_words), "benchmark-items"
    )
    seeds = materialize_scratch_table(
        _select_rare_seeds(items, texts, settings), "seeds"
    )
    seed_hits = materialize_scratch_table(
        _find_seed_hits(texts, seeds, settings.seed_words), "seed-hits"
    )
    passages = materialize_scratch_table(
        _find_candidate_passages(seed_hits, items, seeds, settings.seed_words),
        "passages",
    )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches):
            if alignments := list(_align_batch(batch, settings)):
                row_indices, *columns = map(list, zip(*alignments, strict=True))
                yield batch["key"].take(row_indices), *columns

    schema = StructType([texts.schema["key"], *StructType.fromDDL(_ALIGNMENT_SCHEMA)])
    matches = map_batches(
        join_to_texts(texts, passages, "key"), align_batches, schema
    ).distinct()
    return seed_hits.select("key"), matches


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def hash_words_and_ngrams(texts: pa.Array) -> Columns:
        words = _hash_normalised_words(texts)
        return words.to_lists(), skip_gram_hashes(words, seed_words).to_lists()

    texts = benchmark.select(col("item_id").cast("bigint"), as_text("text"))
    items = map_texts(
        texts, hash_words_and_ngrams, "words array<bigint>, ngrams array<bigint>"
    )
    items = items.where(size("words") >= seed_words).groupBy("words", "ngrams")
    return items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", xxhash64("words")
    )


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return one row per ``item`` and ``seed``, with the hits ``needed`` within ``reach`` words."""
    words = items.select("item", posexplode("words").alias("place", "word"))
    counts = materialize_scratch_table(
        _count_words(texts, _HashFilter.of(words.select("word"))), "word-counts"
    )
    n_words = counts.agg(F.sum("count")).first()[0] or 0
    log_prob = log((zeroifnull("count") + 1) / (n_words + _VOCABULARY_SIZE)).alias(
        "log_chance"
    )
    ordered_log_probs = array_sort(collect_list(struct("place", log_prob)))[
        "log_chance"
    ]
    item_log_probs = (
        lookup_join(words, counts, "word", "left")
        .groupBy("item")
        .agg(ordered_log_probs.alias("logs"))
    )

    n = settings.seed_words

    def with_probability(seed: Column, ngram_idx: Column) -> Column:
        position = (ngram_idx / n).cast("int")
        skip_pattern = ngram_idx % n
        offsets = (i + (i >= n - skip_pattern).cast("int") for i in range(n))
        probability = exp(sum(get("logs", position + offset) for offset in offsets))
        return struct(
            seed.alias("seed"), skip_pattern.alias("shape"), probability.alias("chance")
        )

    ngrams = F.filter(
        transform("ngrams", with_probability), lambda ngram: ngram["seed"] != 0
    )
    max_distance = (_ALIGNMENT_WINDOW_FACTOR * size("words")).alias("reach")
    candidates = items.join(item_log_probs, "item").select(
        "item", max_distance, inline(array_distinct(ngrams))
    )
    probability_rank = percent_rank().over(
        Window.partitionBy("item", "shape").orderBy("chance", "seed")
    )
    is_seed = (col("chance") <= settings.max_chance) | (
        probability_rank <= settings.min_seed_share
    )
    seeds = (
        candidates.withColumn("is_seed", is_seed)
        .where("is_seed")
        .select("item", "reach", "seed")
    )
    required_hits = least(
        count("*").over(Window.partitionBy("item")), lit(settings.min_seeds)
    )
    return seeds.distinct().withColumn("needed", required_hits.cast("int"))


def _count_words(texts: DataFrame, word_filter: _HashFilter) -> DataFrame:
    """Return the corpus ``count`` of each ``word`` passing the filter. The rest count as word 0."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches):
            words = _hash_normalised_words(batch["text"]).values
            unique_words, counts = np.unique(
                words * word_filter.may_hold(words), return_counts=True
            )
            yield unique_words.view(np.int64), counts

    partial_counts = map_batches(
        texts.select("text"), count_batches, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_seed_hits(texts: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Return each row's candidate ``seeds`` and their indices (``slots``) in its n-gram array."""
    seed_filter = _HashFilter.of(seeds.select("seed"))

    def find_seeds(batch: pa.Array) -> Columns:
        ngrams = skip_gram_hashes(_hash_normalised_words(batch), seed_words)
        hits = np.flatnonzero(
            seed_filter.may_hold(ngrams.values) & (ngrams.values != 0)
        )
        ngram_indices = hits - ngrams.bounds[ngrams.owners(hits)]
        bounds = hits.searchsorted(ngrams.bounds)
        return [
            RaggedArray(values, bounds).to_lists()
            for values in (ngrams.values[hits], ngram_indices)
        ]

    return map_texts(texts, find_seeds, "seeds array<bigint>, slots array<bigint>")


def _find_candidate_passages(
    seed_hits: DataFrame, items: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return each document's candidate items with the word ranges (``stretches``) to align."""
    hits = seed_hits.select(
        "key", inline(arrays_zip("seeds", "slots")).alias("seed", "slot")
    )
    pairs = lookup_join(hits, seeds, "seed").groupBy("key", "item", "needed", "reach")
    ngram_indices = sort_array(collect_set("slot"))
    pairs = pairs.agg(
        transform(ngram_indices, lambda ngram_idx: floor(ngram_idx / seed_words)).alias(
            "places"
        )
    )

    def starts_seed_cluster(position: Column, index: Column) -> Column:
        return get("places", index + col("needed") - 1) - position <= col("reach")

    pairs = pairs.withColumn("leads", F.filter("places", starts_seed_cluster))
    ranges = _merge_hit_ranges(col("leads"), col("reach")).alias("stretches")
    pairs = pairs.where(size("leads") > 0).select("key", "item", ranges)
    candidate_items = collect_list(struct("item_id", "words", "stretches"))
    return (
        lookup_join(pairs, items, "item")
        .groupBy("key")
        .agg(candidate_items.alias("items"))
    )


def _merge_hit_ranges(positions: Column, margin: Column) -> Column:
    """Pad the sorted positions by ``margin`` and merge them into disjoint (start, end) ranges."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(positions, index + step) - position) > 2 * margin, lit(True)
            )

        return F.filter(positions, is_boundary)

    def pad_range(first: Column, last: Column) -> Column:
        return array(greatest(first - margin, lit(0)), last + margin)

    return zip_with(find_boundaries(-1), find_boundaries(1), pad_range)


def _align_batch(batch: pa.RecordBatch, settings: MatchSettings) -> Iterator[tuple]:
    """Yield the batch row index and the :data:`_ALIGNMENT_SCHEMA` values for each match."""
    texts = _normalise_texts(batch["text"])
    words, (starts, ends) = word_hashes(texts, ALPHANUMERIC), word_spans(
        texts, ALPHANUMERIC
    )
    # UTF-8 continuation bytes do not count toward code point offsets.
    continuation_offsets = np.flatnonzero(texts.values & 0xC0 == 0x80)
    candidates = batch["items"].flatten()
    row_indices = batch["items"].value_parent_indices().to_pylist()
    item_words = RaggedArray.of_lists(candidates.field("words"))
    fields = (candidates.field(name).to_pylist() for name in ("item_id", "stretches"))
    for index, (row, item_id, ranges) in enumerate(
        zip(row_indices, *fields, strict=True)
    ):
        item = item_words[index].view(np.uint64)
        alignments = (
            (*smith_waterman(item, words[row][low:high]), low) for low, high in ranges
        )
        raw_score, item_end, passage_end, offset = max(alignments, key=itemgetter(0))
        score = raw_score / (MATCH * len(item))
        if score >= settings.min_score or raw_score >= MATCH * settings.min_words:
            passage = words[row][offset : offset + passage_end]
            *_, length = smith_waterman(item[:item_end][::-1], passage[::-1])
            end_idx = words.bounds[row] + offset + passage_end
            byte_offsets = np.array(
                [texts.bounds[row], starts.values[end_idx - length], ends[end_idx - 1]]
            )
            doc_start, start, stop = (
                byte_offsets - continuation_offsets.searchsorted(byte_offsets)
            ).tolist()
            yield row, item_id, score, start - doc_start, stop - doc_start


def _normalise_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase and replace non-ASCII separators with spaces, preserving code point offsets."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return RaggedArray.of_bytes(normalised)


def _hash_normalised_words(texts: pa.Array) -> RaggedArray:
    return word_hashes(_normalise_texts(texts), ALPHANUMERIC)


@dataclass(frozen=True)
class _HashFilter:
    """A broadcast membership bitmap that sets one bit per hash, capped at 8 MB for any input size."""

    bitmap: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> _HashFilter:
        n_bits = min(_MOST_BITS, _BITS_PER_HASH << hashes.count().bit_length())
        bit_idx = pmod(hashes[0], lit(n_bits))
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_idx % 64).cast("int")
        )
        blocks = hashes.groupBy(shiftright(bit_idx, 6)).agg(bit_or(mask)).toArrow()
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8)))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        bitmap = self.bitmap.value
        blocks = bitmap[(hashes >> 3 & len(bitmap) - 1).view(np.int64)]
        return (blocks >> (hashes.astype(np.uint8) & 7) & 1).view(bool)
