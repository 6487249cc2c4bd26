"""Size-bounded stratified sampling of labelled training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, broadcast, col, row_number

from creditforge.operators.joins import lookup_join
from creditforge.sources.workspace import materialize_scratch_table

_OVERSAMPLE_MARGIN = 50


def bounded_sample(
    df: DataFrame,
    sample_hash: Column,
    group: Column,
    max_per_group: int,
    max_total: int,
) -> DataFrame:
    """Return the rows with the lowest ``max_per_group`` distinct 64-bit hashes in each group.

    If that exceeds ``max_total`` hashes, they are selected round-robin across groups. Each group is
    pre-filtered to about twice its quota, so ranking stays cheap regardless of group size.
    """
    hashes = materialize_scratch_table(
        df.select(group.alias("group"), sample_hash.alias("_draw")), "draws"
    )
    sizes = hashes.groupBy("group").agg(approx_count_distinct("_draw").alias("size"))
    expected_rank = (col("_draw") / 2.0**64 + 0.5) * col("size")
    with_sizes = lookup_join(
        hashes, materialize_scratch_table(sizes, "group-sizes"), "group"
    )
    candidates = with_sizes.where(
        expected_rank <= 2 * max_per_group + _OVERSAMPLE_MARGIN
    ).distinct()
    rank = row_number().over(Window.partitionBy("group").orderBy("_draw"))
    ranked = candidates.select("_draw", rank.alias("rank")).where(
        col("rank") <= max_per_group
    )
    sampled_hashes = ranked.orderBy("rank", "_draw").limit(max_total).select("_draw")
    return df.join(broadcast(sampled_hashes), sample_hash == col("_draw"), "left_semi")
