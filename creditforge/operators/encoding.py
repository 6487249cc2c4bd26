"""One-hot encoding of categorical columns and feature vector assembly."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, concat, concat_ws, lit, when

from creditforge.functions.numbers import indicator
from creditforge.operators.joins import lookup_join, many_to_many_join
from creditforge.operators.profile import unpivot_columns, value_counts
from creditforge.operators.sizing import collect_at_most
from creditforge.sources.workspace import materialize_scratch_table

Levels = Mapping[str, Sequence[str]]


def find_levels(df: DataFrame, columns: Sequence[str], max_levels: int) -> Levels:
    """Return each column's distinct non-null values, by descending frequency, then code point.

    Each level is meant to become a column, so ``max_levels`` limits how many may be collected.
    """
    counts = (
        unpivot_columns(df, columns).dropna().groupBy("column_name", "value").count()
    )
    levels = collect_at_most(counts, max_levels, f"levels in {', '.join(columns)}")
    levels.sort(key=lambda level: (-level["count"], level.value))
    return {
        name: [level.value for level in levels if level.column_name == name]
        for name in columns
    }


def one_hot_columns(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace each categorical column with one ``<column>_<level>`` indicator per level.

    Null and unknown values encode as all zeros. Fixed levels keep training and scoring consistent.
    """
    indicators = (
        indicator(col(column) == level).alias(f"{column}_{level}")
        for column, column_levels in levels.items()
        for level in column_levels
    )
    return df.select(*(name for name in df.columns if name not in levels), *indicators)


def one_hot_rows(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """One-hot encode all observed levels in long format: the keys, ``dummy`` and a 0/1 ``value``.

    Levels are stored as row values, so cardinality and column naming restrictions do not apply.
    """
    values = unpivot_columns(df, columns, keys)
    levels = (
        values.select("column_name", col("value").alias("_level")).dropna().distinct()
    )
    return many_to_many_join(
        values, materialize_scratch_table(levels, "levels"), "column_name"
    ).select(
        *keys,
        concat_ws("_", "column_name", "_level").alias("dummy"),
        indicator(col("value") == col("_level")).alias("value"),
    )


def feature_array(features: Iterable[Column | str]) -> Column:
    """Assemble the features, in order, into an array of doubles."""
    return array(*features).cast("array<double>")


@dataclass(frozen=True)
class FormulaEncoding:
    """Feature encoder for the R formula ``label ~ .``: numeric columns unchanged, then one-hot
    indicators by descending frequency. The last level is dropped and encodes as all zeros.

    Produces the same vectors as Spark's ``RFormula``, which cannot be used because it fails on
    empty-string levels and single-level columns. ``levels`` is the materialized output of
    :func:`level_index` and may be any size; only per-column counts are held on the driver.
    """

    numeric: Sequence[str]
    n_indicators: Mapping[str, int]
    levels: DataFrame | None

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FormulaEncoding:
        """Learn the levels of the categorical columns from ``df``."""
        if not categorical:
            return cls(tuple(numeric), {}, None)
        levels = materialize_scratch_table(level_index(df, categorical), "levels")
        counts = dict(levels.groupBy("column_name").agg(F.max("level_index")).collect())
        return cls(
            tuple(numeric), {name: counts.get(name, 0) for name in categorical}, levels
        )

    def feature_names(self) -> list[str]:
        """Return the feature names in order. Indicators are suffixed with their ``level_index``."""
        sizes = self.n_indicators.items()
        return [
            *self.numeric,
            *(f"{name}_{index}" for name, n in sizes for index in range(n)),
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features``, an array of doubles. Null and unknown levels encode as all zeros."""
        indexed_df = df
        feature_arrays = [feature_array(self.numeric)]
        for name, n_indicators in self.n_indicators.items():
            index_col = f"_{name}_index"
            levels = self.levels.where(col("column_name") == name).select(
                "level", "level_index"
            )
            indexed_df = indexed_df.withColumn("_level", col(name).cast("string"))
            indexed_df = lookup_join(
                indexed_df, levels.toDF("_level", index_col), "_level", "left"
            )
            feature_arrays.append(_one_hot_array(col(index_col), n_indicators))
        return indexed_df.select(*df.columns, concat(*feature_arrays).alias("features"))


def level_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the level lookup table for :class:`FormulaEncoding`.

    Returns ``column_name``, ``level``, ``n_rows``, a zero-based ``level_index``, and a ``dropped``
    flag that marks each column's last level.
    """
    ranked = value_counts(df, columns, drop_nulls=True)
    return ranked.select(
        "column_name",
        col("value").alias("level"),
        "n_rows",
        (col("position") - 1).alias("level_index"),
        (col("position") == col("n_positions")).alias("dropped"),
    )


def _one_hot_array(index: Column, length: int) -> Column:
    zeros = partial(array_repeat, lit(0.0))
    one_hot = concat(zeros(index), array(lit(1.0)), zeros(length - 1 - index))
    return when(index < length, one_hot).otherwise(zeros(length))
