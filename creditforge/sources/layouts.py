"""Explicit schemas for the raw tables, with their warehouse and CSV export column names.

Schema inference is avoided because it requires an extra pass over the data, and a single ``?``
would cause a numeric column to be inferred as a string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Layout:
    """The schema and CSV format of a raw table.

    The first column is the ID. The CSV file has the same columns in the same order.
    """

    name: str
    ddl: str
    file_name: str
    header: str
    separator: str = ","
    missing_mark: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.ddl.split(",")]

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def file_columns(self) -> list[str]:
        return self.header.split(self.separator)


ACCOUNT = Layout(
    name="bank_account",
    ddl="ac_id bigint, dstc_id bigint, frq string, ac_opn_dt int",
    file_name="account.csv",
    header="account_id,district_id,frequency,date",
)
CARD = Layout(
    name="bank_card",
    ddl="card_id bigint, card_dspl_id bigint, card_tp string, card_issu_dt string",
    file_name="card.csv",
    header="card_id,disp_id,type,issued",
)
CLIENT = Layout(
    name="bank_client",
    ddl="clnt_identn_nbr bigint, dob string, dstc_id bigint",
    file_name="client.csv",
    header="client_id,birth_number,district_id",
)
DISPOSITION = Layout(
    name="bank_disposition",
    ddl="dspn_id bigint, clnt_identn_nbr bigint, ac_id bigint, dspn_tp string",
    file_name="disp.csv",
    header="disp_id,client_id,account_id,type",
)
DISTRICT = Layout(
    name="bank_district",
    ddl=(
        "a1 bigint, a2 string, a3 string, a4 int, a5 int, a6 int, a7 int, a8 int, a9 int, "
        "a10 double, a11 int, a12 string, a13 double, a14 int, a15 string, a16 int"
    ),
    file_name="district.csv",
    header=",".join(f"A{position}" for position in range(1, 17)),
    missing_mark="?",
)
LOAN = Layout(
    name="bank_loan",
    ddl=(
        "loan_id bigint, ac_id bigint, loan_dt int, loan_amt int, loan_drtn int, mo_pymt int, "
        "loan_st string"
    ),
    file_name="loan.csv",
    header="loan_id,account_id,date,amount,duration,payments,status",
)
ORDER = Layout(
    name="bank_order",
    ddl=(
        "ordr_id bigint, ac_id bigint, bnk_code_receipient string, ac_nbr_receipient string, "
        "amt double, pymt_characterization string"
    ),
    file_name="order.csv",
    header="order_id,account_id,bank_to,account_to,amount,k_symbol",
)
TRANSACTION = Layout(
    name="bank_trans",
    ddl=(
        "txn_id bigint, ac_id bigint, txn_dt int, txn_tp string, mode_of_txn string, "
        "txn_amt double, txn_bal string, tranaction_characterization string, partner_bnk string, "
        "partner_bnk_ac_nbr string"
    ),
    file_name="trans.csv",
    header="trans_id;account_id;date;type;operation;amount;balance;k_symbol;bank;account",
    separator=";",
)

BANK_TABLES = (ACCOUNT, CARD, CLIENT, DISPOSITION, DISTRICT, LOAN, ORDER, TRANSACTION)


def _build_feed_layout(name: str) -> Layout:
    """Build the layout for raw lines awaiting ingestion; ``line_id`` increases in arrival order."""
    return Layout(
        name=name,
        ddl="line_id bigint, file_name string, line_text string",
        file_name=f"{name}.csv",
        header="line_id,file_name,line_text",
    )


LOAN_LINES = _build_feed_layout("loan_csv")
TRANSACTION_LINES = _build_feed_layout("trans_csv")

ALL_TABLES = (*BANK_TABLES, LOAN_LINES, TRANSACTION_LINES)
