"""Raw data quality checks: row counts, nulls, decode failures, unknown codes and orphan keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from creditforge.functions.dates import (
    decode_birth_number,
    decode_birth_text,
    packed_date,
    packed_timestamp,
)
from creditforge.functions.text import parse_digits, parse_number, unquote
from creditforge.operators.profile import null_audit, shape
from creditforge.operators.reshape import project, stack_records, union_all
from creditforge.sources import codes
from creditforge.sources.bank import Source, open_bank
from creditforge.sources.csv_records import MISFITS
from creditforge.sources.layouts import (
    ACCOUNT,
    BANK_TABLES,
    CARD,
    CLIENT,
    DISPOSITION,
    DISTRICT,
    LOAN,
    ORDER,
    TRANSACTION,
    Layout,
)

DECODERS = {
    ACCOUNT: {"ac_opn_dt": packed_date},
    CARD: {"card_issu_dt": packed_timestamp},
    CLIENT: {"dob": lambda text: decode_birth_number(unquote(text)).date},
    DISTRICT: {"a12": parse_number, "a15": parse_digits},
    LOAN: {"loan_dt": packed_date},
    TRANSACTION: {"txn_dt": packed_date, "txn_bal": parse_number},
}

CODE_LISTS = {
    ACCOUNT: {"frq": codes.FREQUENCIES},
    CARD: {"card_tp": codes.CARD_TYPES},
    DISPOSITION: {"dspn_tp": codes.HOLDER_TYPES},
    LOAN: {"loan_st": codes.GOOD_STATUSES + codes.BAD_STATUSES},
    ORDER: {"pymt_characterization": codes.ORDER_CATEGORIES},
    TRANSACTION: {
        "txn_tp": codes.TRANSACTION_TYPES,
        "mode_of_txn": codes.OPERATIONS,
        "tranaction_characterization": codes.TRANSACTION_CATEGORIES,
    },
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (DISPOSITION, "ac_id", ACCOUNT),
    (LOAN, "ac_id", ACCOUNT),
    (ORDER, "ac_id", ACCOUNT),
    (TRANSACTION, "ac_id", ACCOUNT),
    (DISPOSITION, "clnt_identn_nbr", CLIENT),
    (CARD, "card_dspl_id", DISPOSITION),
    (ACCOUNT, "dstc_id", DISTRICT),
    (CLIENT, "dstc_id", DISTRICT),
)


def table_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """Report the row and column counts of every raw table."""
    bank = open_bank(spark, source)
    return union_all(
        _with_table_name(shape(bank.read(table)), table) for table in BANK_TABLES
    )


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, columns and distinct ids per raw table; more rows than ids means duplicates."""
    bank = open_bank(spark, source)
    return union_all(
        _with_table_name(shape(bank.read(table), n_distinct_ids=table.id_column), table)
        for table in BANK_TABLES
    )


def raw_null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and NaN values in every column of the raw tables, before any cleaning."""
    bank = open_bank(spark, source)
    audits = (
        _with_table_name(null_audit(bank.read(table)), table) for table in BANK_TABLES
    )
    return union_all(audits).drop("n_complete_rows")


def decode_failure_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count source nulls, valid values and decode failures for each encoded column."""
    bank = open_bank(spark, source)

    def audit_table(table: Layout) -> DataFrame:
        records = []
        for column, decode in DECODERS[table].items():
            n_present = F.count(column) + F.count(col(MISFITS)[column])
            n_valid = F.count(decode(col(column)))
            records.append(
                (column, F.count("*") - n_present, n_valid, n_present - n_valid)
            )
        counts = stack_records(
            ["column_name", "n_null", "n_valid", "n_invalid"], records
        )
        return _with_table_name(bank.read_with_misfits(table).agg(counts), table)

    return union_all(map(audit_table, DECODERS))


def birth_decoder_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count clients and birth number decoder mismatches by gender and birth decade.

    The groups come from the text decoder, which cleaning does not use; ``n_disagreements`` counts
    the clients for whom the arithmetic decoder returns a different result, and should always be 0.
    """
    birth_number = unquote(col("dob"))
    by_text = decode_birth_text(birth_number)
    by_arithmetic = decode_birth_number(birth_number)
    decoded = project(
        open_bank(spark, source).read(CLIENT),
        gender=by_text.gender,
        birth_decade=(floor(year(by_text.date) / 10) * 10).cast("int"),
        disagrees=struct(*by_text) != struct(*by_arithmetic),
    )
    return decoded.groupBy("gender", "birth_decade").agg(
        F.count("*").alias("n_clients"), count_if("disagrees").alias("n_disagreements")
    )


def unknown_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count occurrences of each value that is not in its column's code list."""
    bank = open_bank(spark, source)

    def null_if_known(column: str, known_codes) -> Column:
        code = unquote(col(column))
        return when(~code.isin(*known_codes), code)

    def select_unknown_codes(table: Layout) -> DataFrame:
        records = (
            (name, null_if_known(name, known))
            for name, known in CODE_LISTS[table].items()
        )
        return _with_table_name(
            bank.read(table).select(stack_records(["column_name", "code"], records)),
            table,
        )

    unknown_codes = union_all(map(select_unknown_codes, CODE_LISTS)).where(
        isnotnull("code")
    )
    return unknown_codes.groupBy(*unknown_codes.columns).agg(
        F.count("*").alias("n_rows")
    )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphan values of each foreign key, which would go unmatched in a join.

    Primary and foreign keys are unioned and grouped once instead of running eight joins. Partial
    aggregation counts hot keys before the shuffle.
    """
    bank = open_bank(spark, source)

    def select_keys(table: Layout, column: str, parent: Layout, role: int) -> DataFrame:
        return project(
            bank.read(table), parent=lit(parent.name), id=column, role=lit(role)
        )

    pk_role, fk_roles = -1, range(len(FOREIGN_KEYS))
    parents = dict.fromkeys(parent for _, _, parent in FOREIGN_KEYS)
    pk_dfs = [
        select_keys(parent, parent.id_column, parent, pk_role) for parent in parents
    ]
    fk_dfs = [select_keys(*FOREIGN_KEYS[role], role) for role in fk_roles]
    key_counts = (
        union_all(pk_dfs + fk_dfs)
        .groupBy("parent", "id")
        .agg(
            bool_or(col("role") == pk_role).alias("exists"),
            *(count_if(col("role") == role).alias(f"n{role}") for role in fk_roles),
        )
    )
    is_orphan = isnotnull("id") & ~col("exists")
    records = []
    for role, (table, column, _) in enumerate(FOREIGN_KEYS):
        n_rows = col(f"n{role}")
        row_counts = (n_rows, when(isnull("id"), n_rows), when(is_orphan, n_rows))
        sums = (zeroifnull(F.sum(count)) for count in row_counts)
        records.append((table.name, column, *sums, count_if(is_orphan & (n_rows > 0))))
    columns = [
        "table_name",
        "column_name",
        "n_rows",
        "n_null",
        "n_orphan_rows",
        "n_orphan_keys",
    ]
    return key_counts.agg(stack_records(columns, records))


def _with_table_name(report: DataFrame, table: Layout) -> DataFrame:
    return report.select(lit(table.name).alias("table_name"), "*")


QUERIES = (
    table_profile,
    raw_null_audit,
    decode_failure_audit,
    birth_decoder_audit,
    unknown_code_audit,
    orphan_key_audit,
)
