"""From raw warehouse rows to typed rows with plain names, real dates and English codes.

Cleaning is a single projection per table: it drops no row and shuffles nothing, and it applies to
streams as well. What cannot be decoded becomes null, and the audits count it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from creditforge.concurrency import map_concurrently
from creditforge.functions.dates import (
    decode_birth_number,
    packed_date,
    to_packed_date,
    packed_timestamp,
)
from creditforge.functions.numbers import encode_binary, nan_to_null
from creditforge.functions.text import (
    parse_digits,
    parse_number,
    replace_substrings,
    map_codes,
    unquote,
)
from creditforge.operators.reshape import project, stack_records, union_all
from creditforge.sources import codes, layouts
from creditforge.sources.bank import CsvBank, Source, open_bank
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import make_unique_path

# Names of the positional district columns a1 to a16. "noi" is the number of inhabitants, and with
# a size the number of municipalities that have so many; "noc" counts cities and "nocc" crimes.
DISTRICT_COLUMNS = (
    "district_id",
    "district_name",
    "region",
    "noi",
    "noi_less_500",
    "noi_less_2k",
    "noi_less_10k",
    "noi_greater_10k",
    "noc",
    "ratio_of_urban_in",
    "avg_sal",
    "unemployment_rate_95",
    "unemployment_rate_96",
    "num_of_entp_1k_in",
    "nocc_95",
    "nocc_96",
)

# The coded columns of a clean transaction, each with its raw column and its code list.
TRANSACTION_CODES = {
    "type": ("txn_tp", codes.TRANSACTION_TYPES),
    "operation": ("mode_of_txn", codes.OPERATIONS),
    "category_of_payment": (
        "tranaction_characterization",
        codes.TRANSACTION_CATEGORIES,
    ),
}

# What merging a feed adds to a published table.
_MERGE_COLUMNS = ("outcome", "line_id", "previous_response")

CleanQuery = Callable[[SparkSession, Source], DataFrame]


def _unless_published(clean: CleanQuery) -> CleanQuery:
    """Let a query read the table stored under its name if the bank has a ``clean_folder``."""

    @wraps(clean)
    def query(spark: SparkSession, source: Source) -> DataFrame:
        bank = open_bank(spark, source)
        if bank.clean_folder is None:
            return clean(spark, bank)
        published = StoredTable(spark, f"{bank.clean_folder}/{clean.__name__}")
        return published.read().drop(*_MERGE_COLUMNS)

    return query


def loan_response() -> Column:
    """The label of a row with a clean ``status``: 1 for a good loan, 0 for a bad one, else null."""
    return encode_binary(col("status"), codes.GOOD_STATUSES, codes.BAD_STATUSES)


@_unless_published
def clean_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Accounts with their opening date and their statement frequency in English."""
    return project(
        open_bank(spark, source).read(layouts.ACCOUNT),
        account_id="ac_id",
        district_id="dstc_id",
        frequency=_translate_column("frq", codes.FREQUENCIES),
        date=packed_date(col("ac_opn_dt")),
    )


@_unless_published
def clean_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Cards with their issue time, which arrives with or without a time of day."""
    return project(
        open_bank(spark, source).read(layouts.CARD),
        card_id="card_id",
        disp_id="card_dspl_id",
        type=_unquote_column("card_tp"),
        issued=packed_timestamp(col("card_issu_dt")),
    )


@_unless_published
def clean_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Clients with the birth date and the gender that their birth number encodes."""
    birth = decode_birth_number(_unquote_column("dob"))
    return project(
        open_bank(spark, source).read(layouts.CLIENT),
        client_id="clnt_identn_nbr",
        birth_number=birth.date,
        district_id="dstc_id",
        gender=birth.gender,
    )


@_unless_published
def clean_dispositions(spark: SparkSession, source: Source) -> DataFrame:
    """The rights of clients to use accounts, as owner or as a further user."""
    return project(
        open_bank(spark, source).read(layouts.DISPOSITION),
        disp_id="dspn_id",
        client_id="clnt_identn_nbr",
        account_id="ac_id",
        type=_translate_column("dspn_tp", codes.HOLDER_TYPES),
    )


@_unless_published
def clean_districts(spark: SparkSession, source: Source) -> DataFrame:
    """Districts with named columns; the two figures that arrive as text become numbers."""
    raw = open_bank(spark, source).read(layouts.DISTRICT)
    numbers = {"a12": parse_number(col("a12")), "a15": parse_digits(col("a15"))}
    return raw.withColumns(numbers).toDF(*DISTRICT_COLUMNS)


@_unless_published
def clean_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Loans with the day they were granted and their bare status code."""
    return project(
        open_bank(spark, source).read(layouts.LOAN),
        loan_id="loan_id",
        account_id="ac_id",
        date=packed_date(col("loan_dt")),
        amount="loan_amt",
        duration="loan_drtn",
        payments=col("mo_pymt").cast("double"),
        status=_unquote_column("loan_st"),
    )


@_unless_published
def clean_payment_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Standing orders with bare payee details and their payment category in English."""
    return project(
        open_bank(spark, source).read(layouts.ORDER),
        order_id="ordr_id",
        account_id="ac_id",
        bank_to=_unquote_column("bnk_code_receipient"),
        account_to=_unquote_column("ac_nbr_receipient"),
        amount=nan_to_null(col("amt")),
        category_of_payment=_translate_column(
            "pymt_characterization", codes.ORDER_CATEGORIES
        ),
    )


@_unless_published
def clean_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """The ledger with real dates, numeric balances and English codes; repeated rows stay."""
    return decode_transactions(open_bank(spark, source).read(layouts.TRANSACTION))


def read_transactions_between(
    spark: SparkSession, source: Source, first: date, last: date
) -> DataFrame:
    """The clean transactions booked from ``first`` to ``last``.

    The range is tested on the date as it is stored, so that Parquet can skip the rest.
    """
    bank = open_bank(spark, source)
    if bank.clean_folder is not None:
        return clean_transactions(spark, bank).where(col("date").between(first, last))
    in_range = col("txn_dt").between(to_packed_date(first), to_packed_date(last))
    return decode_transactions(bank.read(layouts.TRANSACTION).where(in_range)).dropna(
        subset="date"
    )


def decode_transactions(raw: DataFrame) -> DataFrame:
    """Clean a table or a stream of raw transactions."""
    return project(
        raw,
        trans_id="txn_id",
        account_id="ac_id",
        date=packed_date(col("txn_dt")),
        type=_translate_column(*TRANSACTION_CODES["type"]),
        operation=_translate_column(*TRANSACTION_CODES["operation"]),
        amount=nan_to_null(col("txn_amt")),
        balance=parse_number(col("txn_bal")),
        category_of_payment=_translate_column(
            *TRANSACTION_CODES["category_of_payment"]
        ),
        bank="partner_bnk",
        account="partner_bnk_ac_nbr",
    )


def translate_codes_chained(spark: SparkSession, source: Source) -> DataFrame:
    """Transaction codes translated inside longer text too, such as ``SIPO/UVER``.

    That also garbles a code that contains another, so ``differs`` flags the rows in which the
    result is not that of :func:`clean_transactions`, which translates whole values only.
    """
    chained, differs = {}, lit(False)
    for name, (column, names) in TRANSACTION_CODES.items():
        chained[name] = replace_substrings(_unquote_column(column), names)
        differs |= ~chained[name].eqNullSafe(_translate_column(column, names))
    raw = open_bank(spark, source).read(layouts.TRANSACTION)
    return project(raw, trans_id="txn_id", **chained, differs=differs)


CLEAN_TABLES = (
    clean_transactions,
    clean_accounts,
    clean_cards,
    clean_clients,
    clean_dispositions,
    clean_districts,
    clean_loans,
    clean_payment_orders,
)


def publish_clean_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store all eight clean tables, and report the rows and nulls of every stored column.

    Nothing is written unless every raw table has its declared schema. Each table, named after its
    query, is replaced in one step, so the job can be stopped or repeated at any point. What CSV
    files hold that cannot be read is stored beside them, as ``file_faults``.
    """
    bank = open_bank(spark, source)
    bank.check_schemas(layouts.BANK_TABLES)
    target = target or make_unique_path(spark, "clean-tables")
    if isinstance(bank, CsvBank):
        StoredTable(spark, f"{target}/file_faults").replace(bank.faults())

    def publish(query) -> DataFrame:
        name = query.__name__
        stored = (
            StoredTable(spark, f"{target}/{name}").replace(query(spark, bank)).read()
        )
        counts = ((name, c, count("*"), count_if(isnull(c))) for c in stored.columns)
        return stored.agg(
            stack_records(["table_name", "column_name", "n_rows", "n_null"], counts)
        )

    return union_all(map_concurrently(spark, publish, CLEAN_TABLES))


def _unquote_column(column: str) -> Column:
    return unquote(col(column))


def _translate_column(column: str, names: dict[str, str]) -> Column:
    return map_codes(_unquote_column(column), names)


QUERIES = (*CLEAN_TABLES, translate_codes_chained, publish_clean_tables)
