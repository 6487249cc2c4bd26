"""Ingest transaction and loan CSV feeds, accounting for every input line.

Each line is validated with a single regular expression. Only valid lines are parsed, and only the
few invalid ones go through field-level validation.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from creditforge.concurrency import map_concurrently
from creditforge.functions.dates import PACKED_DATE_PATTERN, packed_date
from creditforge.functions.delimited import (
    any_field_pattern,
    field_pattern,
    field_text,
    split_fields,
)
from creditforge.functions.text import (
    NUMBER_PATTERN,
    digits_pattern,
    matches_fully,
    map_codes,
    unquote,
)
from creditforge.operators.reshape import project, stack_records
from creditforge.sources import codes, layouts
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.layouts import Layout
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

MAX_ID_DIGITS = 18
MAX_TERM_DIGITS = 9


@dataclass(frozen=True)
class Field:
    """Parsing rule for a CSV field: a decoder and an optional validation ``pattern``.

    A ``required`` field must not be empty.
    """

    decode: Callable[[Column], Column]
    pattern: str | None = None
    required: bool = False


@dataclass(frozen=True)
class Feed:
    """A table of raw ``lines`` in the CSV format of the ``records`` table.

    ``fields`` maps each clean column name to its parsing rule, in file order.
    """

    lines: Layout
    records: Layout
    fields: Mapping[str, Field]

    def patterns(self) -> list[str]:
        """Return one regular expression per field, matching its valid CSV representations."""
        wildcard = any_field_pattern(self.records.separator)
        return [
            (
                field_pattern(field.pattern, not field.required)
                if field.pattern
                else wildcard
            )
            for field in self.fields.values()
        ]

    def accepts(self, line: Column) -> Column:
        """Check whether the line is well-formed."""
        return matches_fully(line, self.records.separator.join(self.patterns()))

    def splits(self, line: Column) -> Column:
        """Check whether the line has the expected field count, regardless of content."""
        separator = self.records.separator
        return matches_fully(
            line, separator.join([any_field_pattern(separator)] * len(self.fields))
        )


def _code_field(code_map: Mapping[str, str]) -> Field:
    return Field(lambda text: map_codes(unquote(text), code_map))


def _numeric_field(data_type: str, pattern: str, required: bool = False) -> Field:
    return Field(lambda text: text.try_cast(data_type), pattern, required)


_ID_FIELD = _numeric_field("bigint", digits_pattern(MAX_ID_DIGITS), required=True)
_DATE_FIELD = Field(
    lambda text: packed_date(text.try_cast("int")), PACKED_DATE_PATTERN, required=True
)
_TEXT_FIELD = Field(lambda text: text)

TRANSACTION_FEED = Feed(
    layouts.TRANSACTION_LINES,
    layouts.TRANSACTION,
    {
        "trans_id": _ID_FIELD,
        "account_id": _ID_FIELD,
        "date": _DATE_FIELD,
        "type": _code_field(codes.TRANSACTION_TYPES),
        "operation": _code_field(codes.OPERATIONS),
        "amount": _numeric_field("double", NUMBER_PATTERN),
        "balance": _numeric_field("double", NUMBER_PATTERN),
        "category_of_payment": _code_field(codes.TRANSACTION_CATEGORIES),
        "bank": _TEXT_FIELD,
        "account": _TEXT_FIELD,
    },
)
LOAN_FEED = Feed(
    layouts.LOAN_LINES,
    layouts.LOAN,
    {
        "loan_id": _ID_FIELD,
        "account_id": _ID_FIELD,
        "date": _DATE_FIELD,
        "amount": _numeric_field("int", digits_pattern(MAX_TERM_DIGITS)),
        "duration": _numeric_field("int", digits_pattern(MAX_TERM_DIGITS)),
        "payments": _numeric_field("double", digits_pattern(MAX_TERM_DIGITS)),
        "status": Field(unquote),
    },
)
FEEDS = (TRANSACTION_FEED, LOAN_FEED)

# Lenient parsing accepts any numeric value for the loan terms.
_LENIENT_LOAN_FIELDS = dict.fromkeys(
    ("amount", "duration", "payments"), _numeric_field("double", NUMBER_PATTERN)
)
LENIENT_FEEDS = (
    TRANSACTION_FEED,
    replace(LOAN_FEED, fields={**LOAN_FEED.fields, **_LENIENT_LOAN_FIELDS}),
)
_LENIENT_COLUMNS = (
    "account_id",
    "date",
    "amount",
    "balance",
    "duration",
    "payments",
    "misfits",
)


def accepted_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the valid lines of a table or stream into clean rows, retaining ``line_id``."""
    fields_df = _with_field_texts(lines.where(feed.accepts(col("line_text"))), feed)
    parsed_columns = {
        name: field.decode(col(name)) for name, field in feed.fields.items()
    }
    return project(fields_df, line_id="line_id", **parsed_columns)


def rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return malformed lines with their first validation error, ignoring header and empty lines."""
    line = col("line_text")
    rejected_df = lines.where(~line.isin(feed.records.header, "") & ~feed.accepts(line))
    reason = when(~feed.splits(line), f"does not split into {len(feed.fields)} fields")
    for name, field in feed.fields.items():
        if field.pattern:
            is_invalid = coalesce(
                ~matches_fully(col(name), field.pattern), lit(field.required)
            )
            reason = reason.when(is_invalid, f"invalid {name}")
    return _with_field_texts(rejected_df, feed).select(
        *lines.columns, reason.alias("reason")
    )


def ingest(lines: DataFrame, feed: Feed, target: str) -> DataFrame:
    """Write ``accepted`` and ``quarantine`` tables under ``target`` and return the accepted rows."""
    spark = lines.sparkSession
    builders = {"accepted": accepted_rows, "quarantine": rejected_lines}

    def write_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{target}/{name}").replace(
            builders[name](lines, feed)
        )

    accepted_table, _ = map_concurrently(spark, write_table, builders)
    return accepted_table.read()


def ingest_lenient(lines: DataFrame, feed: Feed, target: str) -> DataFrame:
    """Parse each line with the expected field count, field by field, and return the rows.

    Writes them to ``records``, with all raw values in ``texts`` and unparseable values in
    ``misfits`` as ``name=text``. Also writes per-column counts of empty and unparseable values to
    ``columns``, and lines with the wrong field count to ``quarantine``.
    """
    spark = lines.sparkSession
    line = col("line_text")
    lines = lines.where(~line.isin(feed.records.header, ""))
    parsed_columns = {}
    parse_errors = []
    column_counts = []
    for header, (name, field) in zip(
        feed.records.file_columns, feed.fields.items(), strict=True
    ):
        text = col(name)
        stored_text = col("texts")[name]
        is_valid = matches_fully(text, field.pattern) if field.pattern else lit(True)
        parsed_columns[name] = field.decode(when(is_valid, text))
        parse_errors.append(when(~is_valid, concat(lit(f"{header}="), text)))
        n_empty = count_if(stored_text.isNull())
        column_counts.append(
            (header, count("*"), n_empty, count(stored_text) - count(name))
        )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{target}/{name}").replace(df).read()

    audit_columns = {
        "texts": struct(*feed.fields),
        "misfits": array_compact(array(*parse_errors)),
    }
    fields_df = _with_field_texts(lines.where(feed.splits(line)), feed)
    records_df = write_table(
        "records",
        project(fields_df, line_id="line_id", **parsed_columns, **audit_columns),
    )
    column_stats = stack_records(
        ["column_name", "n_records", "n_empty", "n_misfits"], column_counts
    )
    write_table("columns", records_df.agg(column_stats))
    n_quarantined = write_table("quarantine", lines.where(~feed.splits(line))).count()
    log.info(
        "%s: %d lines do not split into the header's fields",
        feed.lines.name,
        n_quarantined,
    )
    return records_df


def ingest_transaction_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load semicolon-separated transaction lines as clean rows, and quarantine malformed ones."""
    lines = open_bank(spark, source).read(TRANSACTION_FEED.lines)
    return ingest(
        lines, TRANSACTION_FEED, target or make_unique_path(spark, "transaction-load")
    )


def ingest_loan_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load comma-separated loan lines as clean rows, and quarantine malformed ones."""
    lines = open_bank(spark, source).read(LOAN_FEED.lines)
    return ingest(lines, LOAN_FEED, target or make_unique_path(spark, "loan-load"))


def salvage_csv_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the records of both feeds leniently, preserving unparseable values as raw text."""
    target = target or make_unique_path(spark, "salvaged-records")

    def load_records(lines: DataFrame, feed: Feed) -> DataFrame:
        records_df = ingest_lenient(lines, feed, f"{target}/{feed.lines.name}").drop(
            "texts"
        )
        return records_df.withColumnRenamed(next(iter(feed.fields)), "record_id")

    combined_df = _union_feed_reports(spark, source, load_records, LENIENT_FEEDS)
    return combined_df.select("source", "line_id", "record_id", *_LENIENT_COLUMNS)


def csv_rejected_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return both feeds' malformed lines with the first error in each, for correction upstream."""
    return _union_feed_reports(spark, source, rejected_lines)


def csv_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report header, empty, accepted and rejected line counts and the date range per input file."""

    def summarize_files(lines: DataFrame, feed: Feed) -> DataFrame:
        line = col("line_text")
        fields_df = _with_field_texts(lines, feed, only_where=feed.accepts(line))
        parsed_df = fields_df.withColumn(
            "date", feed.fields["date"].decode(col("date"))
        )
        n_lines = count("*")
        n_accepted = count("date")
        n_header = count_if(line == feed.records.header)
        n_empty = count_if(line == "")
        return parsed_df.groupBy("file_name").agg(
            n_lines.alias("n_lines"),
            n_header.alias("n_header"),
            n_empty.alias("n_empty"),
            n_accepted.alias("n_accepted"),
            (n_lines - n_header - n_empty - n_accepted).alias("n_rejected"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    return _union_feed_reports(spark, source, summarize_files)


def csv_column_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the narrowest type per file and column, to detect numbers that load as strings."""

    def infer_narrowest_type(text: Column) -> Column:
        type_rank = (
            when(matches_fully(text, f"-?{digits_pattern(MAX_ID_DIGITS)}"), 0)
            .when(matches_fully(text, NUMBER_PATTERN), 1)
            .when(isnotnull(text), 2)
        )
        return get(lit(["bigint", "double", "string"]), F.max(type_rank))

    def infer_column_types(lines: DataFrame, feed: Feed) -> DataFrame:
        column_stats = (
            (column, count(name), infer_narrowest_type(col(name)))
            for column, name in zip(feed.records.file_columns, feed.fields, strict=True)
        )
        line = col("line_text")
        is_record = (line != feed.records.header) & feed.splits(line)
        per_file = _with_field_texts(lines, feed, only_where=is_record).groupBy(
            "file_name"
        )
        return per_file.agg(
            stack_records(["column_name", "n_values", "inferred_type"], column_stats)
        )

    return _union_feed_reports(spark, source, infer_column_types)


def _with_field_texts(
    lines: DataFrame, feed: Feed, only_where: Column | None = None
) -> DataFrame:
    """Add each field's raw text under its clean name; null for lines that fail ``only_where``."""
    fields = split_fields(col("line_text"), feed.records.separator, len(feed.fields))
    if only_where is not None:
        fields = when(only_where, fields)
    raw_columns = {
        name: field_text(get("_fields", index))
        for index, name in enumerate(feed.fields)
    }
    return lines.withColumn("_fields", fields).withColumns(raw_columns)


def _union_feed_reports(
    spark: SparkSession,
    source: Source,
    report: Callable[[DataFrame, Feed], DataFrame],
    feeds: tuple[Feed, Feed] = FEEDS,
) -> DataFrame:
    bank = open_bank(spark, source)

    def build_feed_report(feed: Feed) -> DataFrame:
        report_df = report(bank.read(feed.lines), feed)
        return report_df.select(lit(feed.lines.name).alias("source"), "*")

    transactions, loans = map_concurrently(spark, build_feed_report, feeds)
    return transactions.unionByName(loans, allowMissingColumns=True)


QUERIES = (
    ingest_transaction_csv,
    ingest_loan_csv,
    salvage_csv_records,
    csv_rejected_lines,
    csv_load_report,
    csv_column_types,
)
