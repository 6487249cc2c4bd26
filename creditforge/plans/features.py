"""Build model input: one row of features and a label for each borrower row.

There are two encodings. The *feature table* keeps two categorical columns as strings, on which the
formula encoding is fitted. The *dummy matrix* is fully numeric and one-hot encodes three
categorical columns with fixed levels, so training and scoring use the same 34 features.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from creditforge.functions.dates import epoch_seconds
from creditforge.functions.numbers import encode_binary, indicator
from creditforge.operators.encoding import (
    FormulaEncoding,
    level_index,
    one_hot_columns,
    one_hot_rows,
)
from creditforge.operators.lookback import Lookback
from creditforge.operators.profile import any_missing, null_audit
from creditforge.operators.reshape import cast_columns
from creditforge.plans.balances import BALANCE_STATISTICS, build_balance_history
from creditforge.plans.borrowers import (
    BORROWER_KEY,
    build_borrower_rows,
    read_loans,
    loan_clients,
)
from creditforge.plans.cleaning import clean_transactions, loan_response
from creditforge.sources import codes
from creditforge.sources.bank import Source
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import (
    checkpoint,
    make_unique_path,
    materialize_scratch_table,
)

log = logging.getLogger(__name__)

LOAN_TERMS = ("amount", "duration", "payments")
DATE_FEATURES = ("date_acct", "date_loan", "birth_number")

FORMULA_NUMERIC_FEATURES = (
    "date_acct_",
    "date_loan_",
    *LOAN_TERMS,
    "birth_number_",
    *BALANCE_STATISTICS,
    "gen",
    "has_card",
)
FORMULA_CATEGORICAL_FEATURES = ("frequency", "type_disp")
FORMULA_FEATURES = (*FORMULA_NUMERIC_FEATURES, *FORMULA_CATEGORICAL_FEATURES)
FEATURE_TABLE_VALUES = (*FORMULA_FEATURES, "response")

DUMMY_LEVELS = {
    "frequency": sorted(codes.FREQUENCIES.values()),
    "type_disp": sorted(codes.HOLDER_TYPES.values()),
    "type_card": sorted(codes.CARD_TYPES),
}
# The 34 features of the dummy matrix, in the order they are passed to the random forest.
DUMMY_FEATURES = (
    "date_acct",
    "date_loan",
    *LOAN_TERMS,
    "birth_number",
    "gender",
    *BALANCE_STATISTICS,
    "has_card",
    *(
        f"{column}_{level}"
        for column, levels in DUMMY_LEVELS.items()
        for level in levels
    ),
)


@dataclass(frozen=True)
class Examples:
    """Materialized feature rows, split into complete rows for training and excluded rows."""

    rows: DataFrame
    complete: DataFrame
    set_aside: DataFrame
    n_set_aside: int

    @classmethod
    def of(cls, feature_rows: DataFrame) -> Examples:
        """Split out and count rows that are missing a feature, the label or a disposition."""
        columns = feature_rows.columns
        has_missing = any_missing(
            feature_rows, [name for name in columns if name != "card_id"]
        )
        materialized = materialize_scratch_table(
            feature_rows.withColumn("_has_gap", has_missing), "examples"
        )
        complete = materialized.where(~col("_has_gap")).drop("_has_gap")
        incomplete = materialized.where(col("_has_gap")).drop("_has_gap")
        n_incomplete = incomplete.count()
        log.info(
            "%d borrower rows lack a feature or the label and are set aside",
            n_incomplete,
        )
        return cls(materialized.drop("_has_gap"), complete, incomplete, n_incomplete)


def with_flags(borrowers: DataFrame) -> DataFrame:
    """Add the label ``response``, ``gen`` (1 for female) and ``has_card`` to borrower rows."""
    return borrowers.withColumns(
        {
            "response": loan_response(),
            "gen": encode_binary(col("gender"), ["F"], ["M"]),
            "has_card": indicator(isnotnull("date_card")),
        }
    )


def build_borrower_features(
    loans: DataFrame, history: Lookback | None, source: Source
) -> DataFrame:
    """Build borrower rows for ``loans`` with balance statistics, flags and epoch-second dates."""
    borrowers = with_flags(build_borrower_rows(loans, source, history))
    return borrowers.withColumns(
        {name: epoch_seconds(col(name)) for name in DATE_FEATURES}
    )


def to_dummy_matrix(features: DataFrame, *keep: str) -> DataFrame:
    """One-hot encode borrower features; select ``keep``, the 34 numeric features and the label."""
    encoded = one_hot_columns(features.withColumn("gender", col("gen")), DUMMY_LEVELS)
    return encoded.select(*dict.fromkeys((*keep, *DUMMY_FEATURES, "response")))


def feature_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the rows of :func:`warehouse_feature_table` without writing them."""
    features = _build_all_loan_features(spark, source)
    renamed = features.withColumnsRenamed({name: f"{name}_" for name in DATE_FEATURES})
    return renamed.select(*BORROWER_KEY, *FEATURE_TABLE_VALUES)


def select_features(
    rows: DataFrame, features: Sequence[str], allowed: Sequence[str]
) -> DataFrame:
    """Select the key, the given features and the label. Ids and the label cannot be features."""
    unknown = [name for name in features if name not in allowed]
    if unknown:
        raise ValueError(f"no feature is called {', '.join(unknown)}")
    if not features or len(set(features)) < len(features):
        raise ValueError("choose at least one feature, and each only once")
    return rows.select(*BORROWER_KEY, *features, "response")


def build_matrix_examples(
    spark: SparkSession, source: Source, features: Sequence[str] = DUMMY_FEATURES
) -> Examples:
    """Build examples from the dummy matrix, ignoring missing values in unselected features."""
    return Examples.of(
        select_features(dummy_feature_matrix(spark, source), features, DUMMY_FEATURES)
    )


def build_formula_examples(complete: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return complete feature table rows with ``features`` and ``label``, plus feature names."""
    numeric_columns, categorical_columns = (
        [name for name in complete.columns if name in feature_group]
        for feature_group in (FORMULA_NUMERIC_FEATURES, FORMULA_CATEGORICAL_FEATURES)
    )
    encoding = FormulaEncoding.fit(complete, numeric_columns, categorical_columns)
    vectors = encoding.encode(complete).withColumnRenamed("response", "label")
    return vectors, encoding.feature_names()


def borrower_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the good/bad label and the gender and card flags for each borrower row."""
    borrowers = with_flags(loan_clients(spark, source))
    return borrowers.select(*BORROWER_KEY, "response", "gen", "has_card")


def warehouse_feature_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    float_type: str = "double",
) -> DataFrame:
    """Build, write and return the feature table, overwriting any previous version.

    No values are imputed and no rows are dropped. ``float_type="float"`` halves the size of the
    monetary columns but loses cent-level precision.
    """
    column_types = dict.fromkeys(("payments", *BALANCE_STATISTICS), float_type)
    table = StoredTable(spark, target or make_unique_path(spark, "feature-table"))
    return table.replace(
        cast_columns(feature_table(spark, source), column_types)
    ).read()


def dummy_feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the numeric ``DUMMY_FEATURES`` and the label for each borrower row."""
    return to_dummy_matrix(_build_all_loan_features(spark, source), *BORROWER_KEY)


def feature_null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values in each feature and the label, and the rows usable for training."""
    return null_audit(feature_table(spark, source), FEATURE_TABLE_VALUES)


def one_hot_all_levels(spark: SparkSession, source: Source) -> DataFrame:
    """One-hot encode all observed levels of the three categoricals, including unknown codes."""
    categorical_columns = list(DUMMY_LEVELS)
    borrowers = checkpoint(
        loan_clients(spark, source).select(*BORROWER_KEY, *categorical_columns)
    )
    return one_hot_rows(borrowers, categorical_columns, BORROWER_KEY)


def formula_level_index(spark: SparkSession, source: Source) -> DataFrame:
    """Index the formula encoding's levels by frequency and flag the dropped reference level."""
    complete = feature_table(spark, source).dropna(subset=FEATURE_TABLE_VALUES)
    return level_index(complete, FORMULA_CATEGORICAL_FEATURES)


def formula_feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warehouse job's training vector and label for each complete borrower row."""
    vectors, _ = build_formula_examples(
        Examples.of(feature_table(spark, source)).complete
    )
    return cast_columns(
        vectors.select(*BORROWER_KEY, "features", "label"), {"label": "double"}
    )


def _build_all_loan_features(spark: SparkSession, source: Source) -> DataFrame:
    history = build_balance_history(clean_transactions(spark, source))
    return build_borrower_features(read_loans(spark, source), history, source)


QUERIES = (
    borrower_flags,
    warehouse_feature_table,
    dummy_feature_matrix,
    feature_null_audit,
    one_hot_all_levels,
    formula_level_index,
    formula_feature_vectors,
)
