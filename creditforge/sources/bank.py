"""Readers for raw bank tables stored in Parquet files, a catalog database or CSV exports."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextvars import Context, copy_context
from dataclasses import dataclass, field
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, explode_outer, isnotnull, isnull, lit
from pyspark.sql.types import StructType

from creditforge.concurrency import map_concurrently
from creditforge.operators.reshape import union_all
from creditforge.operators.sizing import rows_per_partition
from creditforge.sources.csv_records import (
    MALFORMED,
    MISFITS,
    MISFITS_TYPE,
    decode_records,
    text_schema,
)
from creditforge.sources.layouts import ALL_TABLES, BANK_TABLES, Layout
from creditforge.sources.workspace import materialize_scratch_table

log = logging.getLogger(__name__)

# A Unicode noncharacter for CSV options that need a value but should never match the data. With
# Spark's defaults, a quoted empty string is read as null and a NUL before a quote is dropped.
_SENTINEL_CHAR = chr(0xFFFF)
# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Maps each declared type to the stored types that can be losslessly upcast to it.
_COMPATIBLE_TYPES = {
    "int": ("tinyint", "smallint", "int"),
    "bigint": ("tinyint", "smallint", "int", "bigint"),
    "double": ("tinyint", "smallint", "int", "float", "double"),
    "string": ("string",),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a raw table or has an incompatible type."""


@dataclass(frozen=True)
class Bank(ABC):
    """Base class for reading raw tables with their declared schemas and warehouse column names.

    If ``clean_folder`` is set, jobs read the cleaned tables published there, including any later
    merges, instead of cleaning the raw tables again.
    """

    spark: SparkSession
    location: str
    clean_folder: str | None = field(default=None, kw_only=True)

    @abstractmethod
    def read(self, layout: Layout) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""

    @abstractmethod
    def read_stream(self, layout: Layout, **options: str | int) -> DataFrame:
        """Read the table as a streaming DataFrame, in file arrival order."""

    @abstractmethod
    def stored_schema(self, layout: Layout) -> StructType:
        """Return the schema reported by the source."""

    def read_with_misfits(self, layout: Layout) -> DataFrame:
        """Read the table with a map column of raw values that failed to cast and became null."""
        return self.read(layout).withColumn(MISFITS, lit(None).cast(MISFITS_TYPE))

    def check_schemas(self, layouts: Iterable[Layout]) -> None:
        """Fail early on schema drift; a renamed Parquet column would silently read as null."""
        errors_per_table = map_concurrently(self.spark, self._schema_problems, layouts)
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _schema_problems(self, layout: Layout) -> list[str]:
        actual = _type_names(self.stored_schema(layout))
        expected = _type_names(layout.schema)
        return [
            f"{layout.name}.{column} should be {dtype} but is {actual.get(column, 'missing')}"
            for column, dtype in expected.items()
            if actual.get(column) not in _COMPATIBLE_TYPES[dtype]
        ]


class ParquetBank(Bank):
    """Reads from a folder containing one ``<table>.parquet`` file or subfolder per table."""

    def read(self, layout: Layout) -> DataFrame:
        return self.spark.read.schema(layout.ddl).parquet(self._path(layout))

    def read_stream(self, layout: Layout, **options: str | int) -> DataFrame:
        reader = self.spark.readStream.schema(layout.ddl).options(**options)
        return reader.parquet(_to_literal_glob(self._path(layout)))

    def stored_schema(self, layout: Layout) -> StructType:
        return self.spark.read.parquet(self._path(layout)).schema

    def _path(self, layout: Layout) -> str:
        return f"{self.location}/{layout.name}.parquet"


@dataclass(frozen=True)
class CatalogBank(Bank):
    """Reads tables or views from a database in the session catalog, such as a Hive metastore.

    ``table_names`` maps raw table names to catalog names that differ, e.g. ``{"bank_loan": "ln"}``.
    """

    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_tables = set(self.table_names) - {layout.name for layout in ALL_TABLES}
        if unknown_tables:
            raise ValueError(
                f"no raw table is called {', '.join(sorted(unknown_tables))}"
            )

    def read(self, layout: Layout) -> DataFrame:
        return _conform_to_schema(self.spark.table(self._name(layout)), layout)

    def read_stream(self, layout: Layout, **options: str | int) -> DataFrame:
        reader = self.spark.readStream.options(**options)
        return _conform_to_schema(reader.table(self._name(layout)), layout)

    def stored_schema(self, layout: Layout) -> StructType:
        return self.spark.table(self._name(layout)).schema

    def _name(self, layout: Layout) -> str:
        return f"{self.location}.{self.table_names.get(layout.name, layout.name)}"


@dataclass(frozen=True)
class CsvBank(Bank):
    """Reads from a folder containing one CSV file or subfolder of part files per table.

    Each table is parsed once, on first read, and staged as Parquet in the shared folder. Staging
    validates every file's header. Records with the wrong number of fields are dropped, and values
    that fail to cast become null; both are logged and reported by :meth:`faults`. Set
    ``multi_line`` if values may contain line breaks. This makes files non-splittable (one task per
    file), so large tables must be supplied as multiple part files.
    """

    multi_line: bool = False
    _tables: dict[Layout, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )
    _locks: dict[Layout, Lock] = field(
        default_factory=lambda: {layout: Lock() for layout in ALL_TABLES},
        init=False,
        compare=False,
    )
    # Scope staged tables to the context that opened the bank, not the batch that first reads them.
    _opened_in: Context = field(default_factory=copy_context, init=False, compare=False)

    def read(self, layout: Layout) -> DataFrame:
        return self.read_with_misfits(layout).drop(MISFITS)

    def read_with_misfits(self, layout: Layout) -> DataFrame:
        return self._landed(layout).where(isnull(MALFORMED)).drop(MALFORMED)

    def read_stream(self, layout: Layout, **options: str | int) -> DataFrame:
        reader = self.spark.readStream.schema(text_schema(layout.file_columns))
        raw_df = reader.options(**self._options(layout), **options).csv(
            _to_literal_glob(self.path(layout))
        )
        return (
            decode_records(raw_df, layout.schema)
            .where(isnull(MALFORMED))
            .select(layout.columns)
        )

    def stored_schema(self, layout: Layout) -> StructType:
        """Return the declared schema after validating every CSV header against it."""
        return self.read(layout).schema

    def faults(self, layouts: Iterable[Layout] = BANK_TABLES) -> DataFrame:
        """Return parse errors as ``table_name``, ``record_id``, ``column_name`` and ``text``.

        For a malformed record, ``column_name`` is null and ``text`` holds the entire raw record.
        """
        return union_all(
            _list_parse_errors(self._landed(layout), layout) for layout in layouts
        )

    def path(self, layout: Layout) -> str:
        """Return the path to the table's CSV file or folder of part files."""
        return f"{self.location}/{layout.file_name}"

    def _options(self, layout: Layout) -> dict[str, str | bool]:
        return {
            **_CSV_DIALECT,
            "sep": layout.separator,
            "nullValue": layout.missing_mark or _SENTINEL_CHAR,
            "multiLine": self.multi_line,
            "enforceSchema": False,
            "columnNameOfCorruptRecord": MALFORMED,
            # Column pruning prevents the parser from detecting records with missing fields.
            "columnPruning": False,
        }

    def _landed(self, layout: Layout) -> DataFrame:
        with self._locks[layout]:
            if layout not in self._tables:
                self._tables[layout] = self._opened_in.copy().run(self._land, layout)
        return self._tables[layout]

    def _land(self, layout: Layout) -> DataFrame:
        reader = self.spark.read.schema(text_schema(layout.file_columns))
        raw_df = reader.options(**self._options(layout)).csv(self.path(layout))
        try:
            staged_df = materialize_scratch_table(
                decode_records(raw_df, layout.schema), layout.name
            )
        except Py4JJavaError as error:
            if "CSV header" not in str(error):
                raise
            raise SchemaMismatch(
                f"{layout.file_name} should begin with {layout.header}"
            ) from error
        n_malformed, n_cast_errors = staged_df.agg(
            count(MALFORMED), count(MISFITS)
        ).first()
        if n_malformed or n_cast_errors:
            message = "%s: %d records are malformed and left out, %d hold values of another type"
            log.warning(message, layout.file_name, n_malformed, n_cast_errors)
        return staged_df


Source = str | Bank


def open_bank(
    spark: SparkSession, source: Source, default_kind: type[Bank] = ParquetBank
) -> Bank:
    """Open ``catalog:<database>``, ``csv:<folder>`` or, by default, a folder of Parquet tables."""
    if isinstance(source, Bank):
        return source
    prefix, _, location = str(source).partition(":")
    bank_classes = {"catalog": CatalogBank, "csv": CsvBank}
    if prefix in bank_classes and location:
        return bank_classes[prefix](spark, location)
    return default_kind(spark, str(source))


def export_csv(bank: Bank, folder: str) -> CsvBank:
    """Export the eight raw tables to a new folder of CSV files, leaving values unchanged.

    Values may contain line breaks, which makes the files non-splittable. Records per file are
    therefore capped so that large tables are spread across more files.
    """
    csv_bank = CsvBank(bank.spark, folder, multi_line=True)

    def export_table(layout: Layout) -> None:
        writer = bank.read(layout).toDF(*layout.file_columns).write
        writer = writer.option("maxRecordsPerFile", rows_per_partition(bank.spark))
        writer.options(**_CSV_DIALECT, sep=layout.separator).csv(csv_bank.path(layout))

    map_concurrently(bank.spark, export_table, BANK_TABLES)
    return csv_bank


def _conform_to_schema(df: DataFrame, layout: Layout) -> DataFrame:
    return df.select(layout.columns).to(layout.schema)


def _list_parse_errors(staged_df: DataFrame, layout: Layout) -> DataFrame:
    invalid_df = staged_df.where(isnotnull(MALFORMED) | isnotnull(MISFITS))
    errors_df = invalid_df.select(layout.id_column, MALFORMED, explode_outer(MISFITS))
    columns = lit(layout.name), layout.id_column, "key", coalesce(MALFORMED, "value")
    return errors_df.select(*columns).toDF(
        "table_name", "record_id", "column_name", "text"
    )


def _type_names(schema: StructType) -> dict[str, str]:
    return {column.name.lower(): column.dataType.simpleString() for column in schema}


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only this path; file stream sources need one to read a single file."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}"
