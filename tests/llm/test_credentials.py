"""Tests for secret scanning against plain regex and brute-force pairwise references.

All credentials, names and hosts in this module are fake.
"""

from __future__ import annotations

import random
import re

import pytest

from creditforge.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    find_secrets,
    redact_secrets,
)
from creditforge.llm.spans import mask_ranges
from tests.llm.support import prose, make_texts_df
from tests.support import assert_same_rows

ACCESS = "AKIA" + "TEST0123" * 2
RANDOM = "aB3dE5gH7jK9mN1pQ2sT4vW6yZ8"
TRUNCATED_PRIVATE_KEY = "-----BEGIN RSA PRIVATE KEY-----" + "\nMADEUPMADEUPMADEUP" * 2
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "PassWd",
    "ſecret",
    "toKen",
    "=",
    "=",
    ":",
    " ",
    " ",
    '"',
    "'",
    "\n",
]
TEXT_FRAGMENTS += [
    "abc",
    "0123456789ab",
    "AKIA",
    "ABCDEFGH",
    "é",
    "😀",
    "user=me",
    "pwd=1234",
    "\n\n",
]
TEXT_FRAGMENTS += ["host=db.test", RANDOM, "db://a:b@c.test", "." * 30]
CASES = {
    f"see {RANDOM} there": [],
    "user=ada host=db.test https://site.test/": [],
    f"{ACCESS} {RANDOM}": [("access", ACCESS), ("random", RANDOM)],
    f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS)],
    f"[one]\n{ACCESS}\n[two]\n{RANDOM}": [("access", ACCESS)],
    f"{ACCESS}{' ' * 200}{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
    f"{ACCESS}{' ' * 201}{RANDOM}": [("access", ACCESS)],
    f"{ACCESS} {'ordinary-long-word' * 3}": [("access", ACCESS)],
    f"login={RANDOM}": [],
    "é user: ada pwd=1234": [("user", "user: ada"), ("short_assign", "pwd=1234")],
    "sql://ada:1234@db.test:54/x": [("url_login", "ada:1234"), ("url", "db.test:54")],
    "Token='abcde' secret = abcdef": [("assign", "secret = abcdef")],
    f"{TRUNCATED_PRIVATE_KEY}\nand so on": [("private_key", TRUNCATED_PRIVATE_KEY)],
    f"ghp_{'x' * 36}": [("vendor_token", f"ghp_{'x' * 36}")],
}


def basic_spans(text: str) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def reference_spans(text: str, reach: int) -> set[tuple]:
    candidates = [
        (pattern, *span)
        for pattern in CREDENTIAL_PATTERNS
        for span in pattern.find(text)
    ]

    def are_linked(left: tuple, right: tuple) -> bool:
        (first, start, end), (second, next_start, _) = sorted(
            (left, right), key=lambda span: span[1]
        )
        paragraph_breaks = (match.start() for match in re.finditer(r"\n *(?=\n)", text))
        is_near = 0 <= next_start - end <= reach and not any(
            start < pos <= next_start for pos in paragraph_breaks
        )
        return is_near and (first.role == SECRET) != (second.role == SECRET)

    reported = (
        a
        for a in candidates
        if a[0].is_strong or any(are_linked(a, b) for b in candidates)
    )
    return {(pattern.kind, start, end) for pattern, start, end in reported}


@pytest.fixture(scope="module")
def scanned(spark) -> list[tuple[str, list[tuple]]]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(2_000)
    ]
    rows = find_secrets(make_texts_df(spark, enumerate(texts)), reach=20).collect()
    return [(texts[row.doc_id], list(map(tuple, row.spans))) for row in rows]


def test_basic_secret_kinds_match_regex_reference(scanned):
    kinds = {"assign", "access", "hex"}
    for text, spans in scanned:
        assert [span for span in spans if span[0] in kinds] == basic_spans(text)
    assert {span[0] for text, _ in scanned for span in basic_spans(text)} == kinds


def test_interval_join_matches_brute_force(scanned):
    for text, spans in scanned:
        assert sorted(spans) == sorted(reference_spans(text, reach=20))


def test_weak_matches_require_nearby_complementary_match(spark):
    texts = list(CASES)
    actual = {
        texts[row.doc_id]: [
            (kind, texts[row.doc_id][start:end]) for kind, start, end in row.spans
        ]
        for row in find_secrets(make_texts_df(spark, enumerate(texts))).collect()
    }
    assert actual == CASES


def test_redaction_handles_duplicate_and_null_ids(spark):
    long_text = prose(1, 100_000)
    secret_text = f'😀 token="{"ab12" * 8}" end'
    rows = [
        (1, secret_text),
        (1, secret_text),
        (1, "clean"),
        (None, secret_text),
        (2, None),
        (3, ""),
        (4, long_text + secret_text),
    ]
    expected = [
        (doc_id, text and text.replace(secret_text, '😀 [REDACTED]" end'))
        for doc_id, text in rows
    ]
    assert_same_rows(redact_secrets(make_texts_df(spark, rows)).collect(), expected)


def test_masking_merges_overlapping_and_adjacent_ranges():
    assert mask_ranges("0123456789", [(7, 9), (0, 2), (4, 7), (5, 6)], "#") == "#23#9"
