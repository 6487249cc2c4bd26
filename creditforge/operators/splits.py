"""Deterministic train/test splits.

Rows are assigned by a seeded hash of key columns. ``rand`` and ``randomSplit`` depend on the
partitioning, so a new file layout or a retried task would move rows between splits.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from creditforge.operators.reshape import project
from creditforge.operators.sizing import materialise_lookup

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.25
SEED = 42
_BUCKET_BITS = 12
_MAX_LOGGED_CLASSES = 20


def random_split(
    keys: Sequence[str], test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign ``test`` with probability ``test_share``, else ``train``; equal keys share a split."""
    _validate_test_fraction(test_share)
    uniform = shiftrightunsigned(_seeded_hash(keys, seed), 11) / float(2**53)
    return _split_label(uniform < test_share)


def random_fold(keys: Sequence[str], n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``n_folds - 1``; rows with equal keys get the same fold."""
    return pmod(_seeded_hash(keys, seed), lit(n_folds)).cast("int")


def stratified_split(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning exactly ``floor(n * test_share + 0.5)`` of a class's n rows to test.

    The test rows are those with the lowest hashes. Rows are bucketed by the leading hash bits, and
    the bucket counts locate each class's cutoff. Only that bucket, about 1/4,096 of the class, is
    ranked to find the cutoff row. Every row is then compared with the cutoff, without a shuffle
    unless there are too many classes to broadcast.

    ``keys`` must uniquely identify a row. Rows with a null label are dropped. The keys and the
    label are read three times, so materialise expensive inputs first.
    """
    _validate_test_fraction(test_share)
    labelled = df.where(isnotnull(label))
    row_hash = _seeded_hash(keys, seed)
    tiebreak = to_json(struct(*keys))
    hashed = project(labelled, label=label, draw=row_hash, tiebreak=tiebreak)
    cutoffs = _find_test_cutoffs(hashed, test_share)
    if cutoffs is None:
        return labelled.withColumn("split", lit(TRAIN))
    joined = labelled.join(cutoffs.toDF(label, "_draw", "_tiebreak"), label, "left")
    cutoff_hash = col("_draw")
    cutoff_tiebreak = col("_tiebreak")
    is_test = when(row_hash == cutoff_hash, tiebreak <= cutoff_tiebreak).otherwise(
        row_hash < cutoff_hash
    )
    return joined.select(*df.columns, _split_label(is_test).alias("split"))


def split_sizes(df: DataFrame, label: str) -> DataFrame:
    """Return the row count ``n_rows`` per ``split`` and class."""
    return df.groupBy("split", label).agg(F.count("*").alias("n_rows"))


def _find_test_cutoffs(hashed: DataFrame, test_share: float) -> DataFrame | None:
    """Return the test row with the highest hash for each class that has test rows."""
    bucketed = hashed.withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    cutoff_buckets = materialise_lookup(
        _find_cutoff_buckets(bucketed, test_share), "quota-ends"
    )
    if cutoff_buckets is None:
        return None
    for row in cutoff_buckets.take(_MAX_LOGGED_CLASSES):
        log.info(
            "class %s: %d train and %d test rows",
            row.label,
            row.size - row.quota,
            row.quota,
        )
    rank = row_number().over(
        Window.partitionBy("label", "bucket").orderBy("draw", "tiebreak")
    )
    ranked = bucketed.join(cutoff_buckets, ["label", "bucket"]).withColumn("rank", rank)
    cutoffs = ranked.where(col("rank") == col("wanted")).select(hashed.columns)
    return materialise_lookup(cutoffs, "last-test-rows")


def _find_cutoff_buckets(bucketed: DataFrame, test_share: float) -> DataFrame:
    """Find the first bucket that fills each class's test quota, and how many rows it supplies."""
    class_window = Window.partitionBy("label")
    size = F.sum("count").over(class_window)
    count = col("count")
    quota = floor(size * test_share + 0.5)
    n_preceding = F.sum("count").over(class_window.orderBy("bucket")) - count
    buckets = bucketed.groupBy("label", "bucket").count()
    buckets = buckets.withColumns(
        {"size": size, "quota": quota, "wanted": quota - n_preceding}
    )
    n_needed = col("wanted")
    return buckets.where(
        (n_needed <= count) & ((n_needed > 0) | (n_needed == col("quota")))
    )


def _seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *keys)


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _validate_test_fraction(test_share: float) -> None:
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
