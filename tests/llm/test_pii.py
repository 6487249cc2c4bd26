"""Compare anchor-based PII detection with plain regex searches.

All addresses and numbers here are synthetic test data or published examples.
"""

from __future__ import annotations

import random
import re

from creditforge.llm.pii import find_pii, redact_pii
from tests.llm.support import prose, make_texts_df
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    "Bc",
    "@",
    "@",
    ".",
    ".",
    ".",
    "-",
    "+",
    "+1",
    " ",
    "(",
    ")",
    "%",
    "é",
    "😀",
    "٣",
]
TEXT_FRAGMENTS += [
    "0",
    "7",
    "255",
    "256",
    "0010",
    "1.2.",
    "x.y",
    "4111",
    "1111 1111",
    "4111111111111111",
]
CASES = {
    "write Ada [at] mail [dot] test now": [
        ("spelled_email", "Ada [at] mail [dot] test")
    ],
    "ftp://ada:pw@server/": [("url_user", "ada:pw")],
    "Tel: (030) 555-0100.": [("local_phone", "(030) 555-0100")],
    "hotel 555 0100 199": [],
    "Address: 221B Old Mill Road, Town": [("street_address", "221B Old Mill Road")],
    "IBAN DE89 3704 0044 0532 0130 00 and": [("iban", "DE89 3704 0044 0532 0130 00")],
    "iban: GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432")],
    "IBAN BE68 5390 0754 7034 was": [("iban", "BE68 5390 0754 7034")],
    "IBAN BE69 5390 0754 7034": [],
    "Account no. 12345678, account 7": [("account", "12345678")],
    "SSN 219-09-9999, ssn 000-12-3456": [("ssn", "219-09-9999")],
}


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + index % 2)) for index, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


BASIC_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def basic_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASIC_KINDS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def scan_pii(spark, texts: list[str]) -> dict[str, list[tuple]]:
    rows = find_pii(make_texts_df(spark, enumerate(texts))).collect()
    return {texts[row.doc_id]: list(map(tuple, row.spans)) for row in rows}


def test_basic_pii_kinds_match_regex_reference(spark):
    rng = random.Random(1)
    actual = scan_pii(
        spark,
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(50)))
            for _ in range(8_000)
        ],
    )
    assert actual == {text: basic_spans(text) for text in actual}
    assert {span[0] for spans in actual.values() for span in spans} == set(BASIC_KINDS)


def test_detects_additional_kinds_from_keywords_and_url_schemes(spark):
    actual = scan_pii(spark, list(CASES))
    assert {
        text: [(kind, text[a:b]) for kind, a, b in actual[text]] for text in CASES
    } == CASES


def test_fully_scans_inputs_that_cause_quadratic_regex_backtracking(spark):
    suffix = " ada@mail.test"
    texts = [
        fragment * 200_000 + suffix for fragment in ("a", "1", "a@", "+1", "1.", "[at]")
    ]
    for text, spans in scan_pii(spark, texts).items():
        assert spans[0] == ("email", len(text) - len(suffix) + 1, len(text))
    assert scan_pii(spark, ["0" * 5_000 + ".0.0.1"]).popitem()[1] == [("ip", 0, 5_006)]


def test_redaction_keeps_every_row(spark):
    rows = [(1, "é ada@mail.test 10.0.0.1")] * 2 + [
        (None, prose(1)),
        (2, None),
        (3, ""),
    ]
    expected = [(1, "é # #")] * 2 + rows[2:]
    assert_same_rows(redact_pii(make_texts_df(spark, rows), "#").collect(), expected)
