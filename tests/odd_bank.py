"""A small banking dataset covering edge cases, malformed records and data skew.

All data, including the corrupted text, is synthetic. One account has a third of the transactions
and loans, one client has a third of the dispositions, and one disposition has a third of the cards.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from creditforge.sources import codes, layouts
from creditforge.sources.layouts import Layout

HOT_ACCOUNT = 7
LONG_NOTE = 'žluťoučký "kůň"; UROK, 😀 ' * 400

INT_LIMITS = (-(2**31), 2**31 - 1)
INVALID_DATES = (
    None,
    -1,
    0,
    229,
    950229,
    970431,
    961301,
    940600,
    999999,
    19960514,
    *INT_LIMITS,
)
EDGE_CASE_DATES = (101, 10105, 691231, 700101, 960229, 971006, 991231)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "?",
        "NaN",
        "Infinity",
        "12,50",
        "1e3",
        "+5",
        "5.",
        ".5",
        "12d",
        "--1",
        "1 2",
    ),
    *(
        "12\n",
        "\t12",
        '"12"',
        "١٢",
        " 12.50 ",
        "-0",
        "-0.00",
        "007",
        "0.125",
        "-3.14159",
    ),
)
EDGE_CASE_BIRTH_NUMBERS = (
    *(None, "", '""', "?", '"64-03-18"', '"640318 "', "640318\n", "19640318", "٦٤٠٣١٨"),
    *(
        "0",
        "101",
        '"40217"',
        "615230",
        "705001",
        "706301",
        "701301",
        '6"85"903',
        "005229",
    ),
)
EDGE_CASE_ISSUE_TIMES = (
    *(
        None,
        "",
        "?",
        "1996-08-12",
        "960812 09:30",
        "960812 24:00:00",
        "960812 23:59:60",
    ),
    *(
        '"960812"',
        " 960812",
        "960812\n",
        "960230",
        "96081",
        "960812T09:30:00",
        "971006 00:00:00",
    ),
)


def pack_date(day: date) -> int:
    """Encode a date in the warehouse's YYMMDD integer format."""
    return int(f"{day:%y%m%d}")


class _ValueGenerator:
    """Generates random values that are mostly valid, with occasional edge cases."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, *edge_cases, share: float = 0.06):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def key(self, n_keys: int, hot_key: int | None = None) -> int | None:
        if hot_key is not None and self.random.random() < 1 / 3:
            return hot_key
        return self.mostly(self.random.randrange(-2, n_keys + 3), None)

    def day(self) -> date:
        return date(1997, 3, 1) + timedelta(self.random.randrange(450))

    def packed_date(self) -> int | None:
        return self.mostly(pack_date(self.day()), *INVALID_DATES, *EDGE_CASE_DATES)

    def code(self, valid_codes) -> str | None:
        code = self.random.choice(list(valid_codes))
        labels = valid_codes.values() if isinstance(valid_codes, dict) else ()
        edge_cases = (
            None,
            code,
            code.swapcase(),
            f'"{code} "',
            f"{code}/{code}",
            '""',
            " ",
            "ﬁ",
            "😀",
        )
        return self.mostly(f'"{code}"', *edge_cases, *labels, share=0.2)

    def money(self) -> float:
        return self.random.randrange(-200_000, 6_000_000) / 100

    def amount(self) -> float | None:
        return self.mostly(abs(self.money()), None, float("nan"), 0.0, -5.5, 0.001)

    def number_text(self) -> str | None:
        return self.mostly(f"{self.money():.2f}", *EDGE_CASE_NUMBERS, share=0.15)

    def birth_number(self) -> str | None:
        birth_date = date(1905, 1, 1) + timedelta(self.random.randrange(27_000))
        number = pack_date(birth_date) + self.random.choice((0, 5000))
        return self.mostly(f'"{number:06d}"', *EDGE_CASE_BIRTH_NUMBERS, share=0.15)

    def issue_time(self) -> str | None:
        time = self.random.choice(
            ("", " 00:00:00", " 00:00:01", " 09:30:00", " 23:59:59")
        )
        return self.mostly(
            f"{self.day():%y%m%d}{time}", *EDGE_CASE_ISSUE_TIMES, share=0.25
        )

    def lines(self, layout: Layout, records: list[list]) -> list[tuple]:
        """Serialize records as CSV lines, some malformed, with IDs interleaved across files."""
        sep, texts = layout.separator, []
        for record in records:
            fields = ["" if value is None else str(value) for value in record]
            index = self.random.randrange(len(fields))
            field = fields[index]
            edge_cases = (
                "",
                '""',
                '""""',
                "?",
                "-7",
                " 1 ",
                "1" * 19,
                "1" * 10,
                "970230",
                "9701011",
            )
            quoted = (
                f'"{field}"',
                f'{field}"',
                f'"a{sep}b"',
                '"a""b"',
                '"a"b',
                ' "a"',
                "a\\",
            )
            fields[index] = self.mostly(field, *edge_cases, *quoted, share=0.4)
            line = sep.join(fields)
            malformed = (
                layout.header,
                f"{layout.header} ",
                "",
                "  ",
                line[:12],
                f"{line}{sep}0",
            )
            texts.append(
                self.mostly(line, *malformed, LONG_NOTE, '"' * 20_001, share=0.1)
            )
        lines = [
            (3 * n, f"file {n % 3}.csv", text)
            for n, text in enumerate(texts + texts[:5])
        ]
        return [*lines, (-1, "header only.csv", layout.header), (-2, "", "")]


def generate_edge_case_tables(seed: int = 1) -> dict[Layout, list[tuple]]:
    """Generate the rows of every raw table, in random order."""
    gen = _ValueGenerator(seed)
    rand = gen.random.randrange

    def random_account_id() -> int | None:
        return gen.key(40, HOT_ACCOUNT)

    transactions = [
        (
            *(id_, random_account_id(), gen.packed_date()),
            *(gen.code(codes.TRANSACTION_TYPES), gen.code(codes.OPERATIONS)),
            *(gen.amount(), gen.number_text()),
            gen.mostly(
                gen.code(codes.TRANSACTION_CATEGORIES), None, LONG_NOTE, "two\nlines"
            ),
            gen.random.choice((None, "AB", "ab", "A", '"AB"', "")),
            gen.random.choice((None, "007", "7", "B7", " 7")),
        )
        for id_ in range(3_000)
    ]
    orders = [
        (
            id_,
            random_account_id(),
            '"AB"',
            gen.mostly('"0012"', None, LONG_NOTE),
            gen.amount(),
            category,
        )
        for id_ in range(80)
        for category in [gen.code(codes.ORDER_CATEGORIES)]
    ]
    transaction_records = [
        [
            *(
                gen.mostly(rand(2_850, 3_100), 5, share=1 / 3),
                rand(44),
                f"{gen.day():%y%m%d}",
            ),
            *(gen.code(codes.TRANSACTION_TYPES), gen.code(codes.OPERATIONS)),
            *(
                f"{gen.money():.2f}",
                gen.number_text(),
                gen.code(codes.TRANSACTION_CATEGORIES),
            ),
            *('"AB"', "007"),
        ]
        for _ in range(90)
    ]
    loan_records = [
        [
            rand(100, 170),
            rand(44),
            f"{gen.day():%y%m%d}",
            rand(9) * 6_000,
            12,
            rand(900),
            status,
        ]
        for _ in range(120)
        for status in [gen.code("ABCD")]
    ]
    tables = {
        layouts.ACCOUNT: [
            (id_, gen.key(5), gen.code(codes.FREQUENCIES), gen.packed_date())
            for id_ in (*range(-1, 40), 2**63 - 1)
        ],
        layouts.CLIENT: [(id_, gen.birth_number(), gen.key(5)) for id_ in range(70)],
        layouts.DISPOSITION: [
            (id_, gen.key(70, 3), gen.mostly(gen.key(40), 9, share=0.15), holder_type)
            for id_ in range(75)
            for holder_type in [gen.code(codes.HOLDER_TYPES)]
        ],
        layouts.CARD: [
            (id_, gen.key(75, 11), gen.code(codes.CARD_TYPES), gen.issue_time())
            for id_ in range(60)
        ],
        layouts.LOAN: [
            (
                *(id_, random_account_id(), gen.packed_date()),
                gen.mostly(rand(1, 30) * 6_000, None, 0, *INT_LIMITS),
                gen.mostly(rand(1, 6) * 12, None, share=0.02),
                gen.mostly(rand(300, 9_000), None, share=0.02),
                gen.code("AACCBD"),
            )
            for id_ in range(150)
        ],
        layouts.ORDER: orders + orders[:9],
        layouts.TRANSACTION: transactions + transactions[:60] + transactions[5:6] * 300,
        layouts.DISTRICT: [
            (
                n,
                "Žďár, město",
                None,
                *[n] * 6,
                gen.amount(),
                None,
                rate,
                1.5,
                1,
                crimes,
                2,
            )
            for n, (rate, crimes) in enumerate(
                [
                    ("?", "?"),
                    (" 1.5", " 15"),
                    ("2", "0002"),
                    (None, None),
                    ("1,5", "1" * 10),
                ]
            )
        ]
        + [(99, *[None] * 15)],
        layouts.TRANSACTION_LINES: gen.lines(layouts.TRANSACTION, transaction_records),
        layouts.LOAN_LINES: gen.lines(layouts.LOAN, loan_records),
    }
    for rows in tables.values():
        gen.random.shuffle(rows)
    return tables
