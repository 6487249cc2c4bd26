"""Skew-aware joins that stay parallel when one key dominates the input or the output."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    rand,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from creditforge.operators.sizing import (
    can_broadcast,
    fits_one_task,
    rows_per_task,
    materialise_lookup,
)

# A table of keys with too many rows for one task, each with its salt bucket count, or None if
# there are no hot keys. The table may have any number of rows.
HotKeys = DataFrame | None

_SAMPLES_PER_KEY = 100
# Salt buckets are hash partitioned, so each is kept small enough for a task to handle several.
_SALT_BUCKETS_PER_TASK = 8
_NULL_SALT_BUCKETS = 100_000
_BITS_PER_CELL = 64
_BITS_PER_KEY = 16
_FEWEST_BITS_PER_KEY = 2
_ID_BUCKETS = 128


def find_frequent_keys(
    rows: DataFrame, key: str, threshold: int, global_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the values of ``key``, including null, whose count ``n_rows`` exceeds ``threshold``.

    Counts are estimated from a small sample, so they may guide partitioning but must never affect
    results. Any ``global_aggs`` are computed exactly over all rows in the same pass. They are
    returned in one extra row with a null ``n_rows``, unless the input is empty.
    """
    fraction = min(1.0, _SAMPLES_PER_KEY / threshold)
    if global_aggs:
        flagged_df = rows.withColumn("_probed", rand(0) < fraction)
        groups = flagged_df.withColumn("_key", when(col("_probed"), col(key))).rollup(
            "_key"
        )
        n_rows = when(grouping("_key") == 0, count_if("_probed") / fraction)
        counts = groups.agg(n_rows.alias("n_rows"), *global_aggs).withColumnRenamed(
            "_key", key
        )
        return counts.where((col("n_rows") > threshold) | isnull("n_rows"))
    sample_df = rows.select(key).sample(fraction, seed=0)
    counts = sample_df.groupBy(key).agg((count("*") / fraction).alias("n_rows"))
    return counts.where(col("n_rows") > threshold)


def find_hot_keys(
    rows: DataFrame,
    key: str,
    threshold: int | None = None,
    frequent: DataFrame | None = None,
) -> HotKeys:
    """Return the values of ``key`` with more rows than ``threshold`` (default: task capacity).

    Inputs that fit in one task are detected without running a job. Larger inputs are sampled,
    unless the result of :func:`find_frequent_keys` is passed as ``frequent``.
    """
    if threshold is None and fits_one_task(rows):
        return None
    capacity = rows_per_task(rows.sparkSession)
    if frequent is None:
        frequent = find_frequent_keys(rows, key, threshold or capacity)
    n_buckets = ceil(col("n_rows") / capacity).alias("_shares")
    return materialise_lookup(frequent.select(key, n_buckets), "hot-keys")


def mark_null_key_hot(hot_keys: HotKeys, rows: DataFrame, key: str) -> HotKeys:
    """Enable null-key salting for large inputs without counting nulls; no rows are replicated."""
    if hot_keys is not None or fits_one_task(rows):
        return hot_keys
    return rows.select(key, lit(1).alias("_shares")).limit(0)


def with_salt_bucket_count(
    rows: DataFrame, key: str, hot_keys: HotKeys, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the salt bucket count of each row's key: 1 unless the key is hot."""
    if hot_keys is None:
        return rows.withColumn(output_col, lit(1))
    return rows.join(hot_keys.toDF(key, output_col), key, "left").withColumn(
        output_col, coalesce(output_col, lit(1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys = None,
    right_hot: HotKeys = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a salted inner, left or full join, equivalent to ``left.join(right, on, how)``.

    Rows with a hot key are split into salt buckets and the other side's matching rows are
    replicated to every bucket, so each pair matches exactly once. Hot keys are values of the first
    join column and must occur on their side; a side with hot keys also salts its null keys. The
    salt is a hash of the row, so task retries are deterministic. ``n_tasks`` fixes the partition
    count, preventing Spark from coalescing partitions based on their small input size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    if left_hot is None and right_hot is None:
        return left.join(right, keys, how)
    if len(keys) > 1 and (how == "full" or (how == "left" and right_hot is not None)):
        raise ValueError(
            "a side whose unmatched rows are kept can be copied on a single key only"
        )

    salted_keys = [*keys, "_left_share", "_right_share"]
    left = _replicate_for_salts(
        _add_salt(left, keys[0], left_hot, "_left"), keys[0], right_hot, "_right"
    )
    right = _replicate_for_salts(
        _add_salt(right, keys[0], right_hot, "_right"), keys[0], left_hot, "_left"
    )
    if n_tasks:
        left, right = (
            side.repartition(n_tasks, *salted_keys) for side in (left, right)
        )
    # Drop replicas that land in an empty salt bucket: their key has matches in other buckets.
    bucket_count_cols = "_left_shares", "_right_shares"
    is_matched = isnotnull(bucket_count_cols[0]) & isnotnull(bucket_count_cols[1])
    joined = left.join(right, salted_keys, how).where(
        is_matched | (coalesce(*bucket_count_cols) == 1)
    )
    return joined.drop(*salted_keys[-2:], *bucket_count_cols)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    counted: tuple[DataFrame, DataFrame] | None = None,
    spread_nulls: bool = False,
) -> DataFrame:
    """Run a :func:`salted_join` with salt bucket counts based on each key's output size.

    A few thousand rows per side can produce millions, so even small inputs are checked for skew.
    ``counted`` supplies cheaper proxies for the two sides with similar row counts per key. Set
    ``spread_nulls`` if the left side may have many null keys that are missing from its proxy.
    """
    key = on if isinstance(on, str) else on[0]
    salt_counts = _compute_pair_salt_counts(*(counted or (left, right)), key)
    if salt_counts is None:
        left_hot = mark_null_key_hot(None, left, key) if spread_nulls else None
        return salted_join(left, right, on, how, left_hot=left_hot)
    n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_kwargs = {
        "left_hot": salt_counts.select(key, "_left"),
        "right_hot": salt_counts.select(key, "_right"),
    }
    return salted_join(left, right, on, how, **hot_key_kwargs, n_tasks=n_tasks)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join to a materialized lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys in ``rows`` are salted.
    """
    if fits_one_task(lookup_df) and can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how, left_hot=find_hot_keys(rows, key))


def with_ids_of(rows: DataFrame, filter_df: DataFrame, id_column: str) -> DataFrame:
    """Semi join on an integer ID. Cost scales with ``filter_df``, which must be cheap to read.

    Parquet predicate pushdown skips unneeded ID ranges. Remaining rows are filtered before any
    shuffle, by broadcasting the IDs or, if there are too many, with :func:`likely_matches`.
    """
    ids = filter_df.select(id_column).dropna()
    n_ids, min_id, max_id = ids.agg(
        count("*"), F.min(id_column), F.max(id_column)
    ).first()
    if not n_ids:
        return rows.limit(0)
    pruned_df = (
        rows if fits_one_task(rows) else rows.where(_in_id_ranges(ids, min_id, max_id))
    )
    if n_ids <= rows_per_task(rows.sparkSession):
        return pruned_df.join(broadcast(ids), id_column, "semi")
    return likely_matches(pruned_df, ids, n_ids).join(ids.distinct(), id_column, "semi")


def likely_matches(
    rows: DataFrame, keys: DataFrame, n_keys: int, how: str = "semi"
) -> DataFrame:
    """Return rows matching ``keys`` (about ``n_keys`` rows) on its columns, plus false positives.

    Uses a Bloom filter stored as a table of 64-bit cells, capped at a broadcastable size. If the
    filter would be too small to be selective, all rows are returned. ``how="anti"`` returns the
    exact complement.
    """
    n_cells = min(
        rows_per_task(rows.sparkSession), n_keys * _BITS_PER_KEY // _BITS_PER_CELL + 1
    )
    if n_cells * _BITS_PER_CELL < n_keys * _FEWEST_BITS_PER_KEY:
        return rows if how == "semi" else rows.limit(0)
    cast_keys = (col(name).try_cast(dict(rows.dtypes)[name]) for name in keys.columns)
    key_hash = xxhash64(*cast_keys)
    one = lit(1).cast("bigint")
    cell_index = pmod(shiftright(key_hash, 12), lit(n_cells))
    bit_offsets = (
        pmod(shiftright(key_hash, shift), lit(_BITS_PER_CELL)) for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(cell_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (cell_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, on, how)``, except that a null key matches a null key."""

    def with_struct_key(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_key", struct(*on)).drop(*on)

    return (
        with_struct_key(left)
        .join(with_struct_key(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def _compute_pair_salt_counts(
    left: DataFrame, right: DataFrame, key: str
) -> DataFrame | None:
    """Return ``_left`` and ``_right`` salt bucket counts for keys whose output overloads a task.

    Each key's cross product is split into near-square tiles to minimize row replication.
    """
    capacity = rows_per_task(left.sparkSession)
    keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    # If n_left * n_right > capacity, then n_left + n_right > 2 * sqrt(capacity).
    candidates = materialise_lookup(
        find_frequent_keys(keys, key, math.isqrt(capacity)).select(key), "hot-keys"
    )
    if candidates is None:
        return None
    is_left, one = col("_is_left"), lit(1.0)
    n_left, n_right = (greatest(count_if(side), one) for side in (is_left, ~is_left))
    tile_size = max(1.0, capacity / _SALT_BUCKETS_PER_TASK)

    def compute_bucket_count(n_rows: Column, n_other_rows: Column) -> Column:
        return ceil(n_rows * least(n_other_rows, lit(math.sqrt(tile_size))) / tile_size)

    key_stats = null_safe_join(keys, candidates, [key], "semi").groupBy(key)
    key_stats = key_stats.agg(
        n_left * n_right,
        compute_bucket_count(n_left, n_right),
        compute_bucket_count(n_right, n_left),
    )
    key_stats = key_stats.toDF(key, "_n_pairs", "_left", "_right")
    return materialise_lookup(key_stats.where(col("_n_pairs") > capacity), "hot-keys")


def _add_salt(rows: DataFrame, key: str, hot_keys: HotKeys, side: str) -> DataFrame:
    """Add a row-hash salt. Floats are excluded: a recomputed sum may differ in its last digit."""
    if hot_keys is None:
        return rows.withColumn(f"{side}_share", lit(0).cast("bigint"))
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(float|double|map)\b", dtype)
    ]
    n_buckets = when(isnull(key), _NULL_SALT_BUCKETS).otherwise(col("_shares"))
    salt = when(n_buckets > 1, pmod(xxhash64(key, *hash_cols), n_buckets)).otherwise(0)
    return (
        with_salt_bucket_count(rows, key, hot_keys, "_shares")
        .withColumn(f"{side}_share", salt)
        .drop("_shares")
    )


def _replicate_for_salts(
    rows: DataFrame, key: str, hot_keys: HotKeys, side: str
) -> DataFrame:
    """Replicate rows for each of the other side's salts, except null keys, which never match."""
    all_salts = explode(sequence(lit(0), col(f"{side}_shares").cast("bigint") - 1))
    salt = lit(0).cast("bigint") if hot_keys is None else all_salts
    return with_salt_bucket_count(rows, key, hot_keys, f"{side}_shares").withColumn(
        f"{side}_share", salt
    )


def _in_id_ranges(ids: DataFrame, min_id: int, max_id: int) -> Column:
    """Build a range predicate covering all IDs by merging adjacent non-empty buckets."""
    id_col = col(ids.columns[0])
    bucket = call_function("div", id_col, lit((max_id - min_id) // _ID_BUCKETS + 1))
    ranges, previous_index = [], None
    for bucket_index, start, end in sorted(
        ids.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
    ):
        ranges.append(
            (ranges.pop()[0] if bucket_index - 1 == previous_index else start, end)
        )
        previous_index = bucket_index
    return reduce(or_, (id_col.between(start, end) for start, end in ranges))
