"""Test scalar parsing and decoding functions. The malformed values are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lpad, struct, transform

from creditforge.functions.dates import (
    PACKED_DATE_PATTERN,
    decode_birth_number,
    decode_birth_text,
    epoch_seconds,
    packed_date,
    packed_timestamp,
)
from creditforge.functions.delimited import any_field_pattern, field_text, split_fields
from creditforge.functions.numbers import (
    encode_binary,
    mean_from_cents,
    nan_to_null,
    to_cents,
)
from creditforge.functions.text import (
    matches_fully,
    parse_digits,
    parse_number,
    replace_substrings,
    map_codes,
    unquote,
)
from creditforge.sources import codes
from tests.odd_bank import INVALID_DATES, pack_date
from tests.support import make_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield a helper that asserts a column function maps each dictionary key to its value."""

    def check_cases(func, cases: dict, data_type: str = "string") -> None:
        df = make_df(spark, f"value {data_type}", [[value] for value in cases])
        results = [row[0] for row in df.select(func(col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


@pytest.mark.parametrize("century", [19, 20])
def test_packed_date_accepts_exactly_the_valid_dates_in_century(spark, century):
    start = date(century * 100, 1, 1)
    end = date(century * 100 + 100, 1, 1)
    days = (start + timedelta(n) for n in range((end - start).days))
    numbers_df = spark.range(-20_000, 1_020_000)
    decoded_df = numbers_df.select(
        "id", packed_date(col("id").cast("int"), century).alias("day")
    )
    assert dict(decoded_df.dropna().collect()) == {pack_date(day): day for day in days}


def test_packed_date_pattern_agrees_with_parser(spark):
    matches_pattern = matches_fully(
        lpad(col("id").cast("string"), 6, "0"), PACKED_DATE_PATTERN
    )
    is_valid_date = packed_date(col("id").cast("int")).isNotNull()
    assert spark.range(1_000_000).where(matches_pattern != is_valid_date).count() == 0


def test_invalid_packed_dates_are_null(check):
    check(
        packed_date, {930705: date(1993, 7, 5), **dict.fromkeys(INVALID_DATES)}, "int"
    )


def test_packed_timestamp_accepts_optional_time_of_day(check):
    invalid = (
        "960812 09:30",
        "960812 24:00:00",
        "960230",
        "96081",
        '"960812"',
        "960812\n",
        None,
    )
    valid = {
        "931107 00:00:00": datetime(1993, 11, 7),
        "931107": datetime(1993, 11, 7),
        "971006 00:30:00": datetime(1997, 10, 6, 0, 30),
        "000101 23:59:59": datetime(1900, 1, 1, 23, 59, 59),
    }
    check(packed_timestamp, {**valid, **dict.fromkeys(invalid)})


@pytest.mark.parametrize("decode", [decode_birth_number, decode_birth_text])
def test_birth_numbers_decode_to_date_and_gender(check, decode):
    cases = {
        "706213": (date(1970, 12, 13), "F"),
        "450204": (date(1945, 2, 4), "M"),
        "455204": (date(1945, 2, 4), "F"),
        "40217": (date(1904, 2, 17), "M"),
        "615230": (None, "F"),
        "705001": (None, "M"),
        **dict.fromkeys(("", "?", "4502041", "450204 ", "-50204", None), (None, None)),
    }
    check(lambda text: struct(*decode(text)), cases)


def test_birth_decoders_agree_on_every_number(spark):
    text = col("id").cast("string")
    is_mismatch = struct(*decode_birth_number(text)) != struct(*decode_birth_text(text))
    assert spark.range(1_000_100).where(is_mismatch).isEmpty()


def test_epoch_seconds_ignores_time_zone(check):
    cases = {
        date(1970, 1, 1): 0,
        date(1900, 1, 1): -2_208_988_800,
        date(1997, 10, 6): 876_096_000,
    }
    check(epoch_seconds, {**cases, None: None}, "date")


def test_parse_number_accepts_only_plain_decimals(check):
    invalid = (
        "",
        "?",
        "NaN",
        "Infinity",
        "12,50",
        "1e3",
        "+5",
        "5.",
        ".5",
        "12d",
        "12\n",
        "١٢",
    )
    valid = {"900.50": 900.5, " -3 ": -3.0, "007": 7.0}
    check(parse_number, {**valid, **dict.fromkeys(invalid), None: None})


def test_parse_digits_enforces_max_length(check):
    check(
        parse_digits,
        {"0002": 2, "9" * 9: 999_999_999, "1" * 10: None, " 1": None, "-1": None},
    )
    check(lambda text: parse_digits(text, 18), {"9" * 18: 10**18 - 1, "1" * 19: None})


def test_unquote_removes_all_quotes_and_preserves_other_characters(check):
    check(
        unquote,
        {'"A"': "A", '6"85"903': "685903", '""': "", '" a "': " a ", None: None},
    )


def test_map_codes_replaces_only_exact_matches(check):
    unchanged = {text: text for text in ("urok", "UROK ", "SIPO/UVER", "", None)}
    cases = {
        "SANKC. UROK": "sanction_interest",
        "UROK": "interest_credited",
        **unchanged,
    }
    check(lambda text: map_codes(text, codes.TRANSACTION_CATEGORIES), cases)


def test_replace_substrings_follows_mapping_order(check):
    categories = {
        "SANKC. UROK": "SANKC. interest_credited",
        "SIPO/UVER": "household/loan_paymt",
    }
    check(
        lambda text: replace_substrings(text, codes.TRANSACTION_CATEGORIES), categories
    )
    operations = {
        "VYBER KARTOU": "creditcard_wd",
        "VYBERVYBER": "cash_wdcash_wd",
        None: None,
    }
    check(lambda text: replace_substrings(text, codes.OPERATIONS), operations)
    check(lambda text: replace_substrings(text, {"A.": "$1"}), {"A.": "$1", "AB": "AB"})


def test_encode_binary_returns_null_for_unknown_values(check):
    cases = {"A": 1, "C": 1, "B": 0, "D": 0, "a": None, "A ": None, None: None}
    check(
        lambda status: encode_binary(status, codes.GOOD_STATUSES, codes.BAD_STATUSES),
        cases,
    )


def test_nan_becomes_null(check):
    check(
        nan_to_null,
        {math.nan: None, math.inf: math.inf, 1.5: 1.5, None: None},
        "double",
    )


def test_mathematically_equal_means_are_identical_doubles(spark):
    groups = [[0.15], [0.1, 0.2], [0.07, 0.29, 0.09], [1_000_000.01, -999_999.71]]
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in enumerate(groups) for x in values],
    )
    means_df = df.groupBy("key").agg(
        mean_from_cents(F.sum(to_cents(col("x"))), count("x"))
    )
    assert {mean for _, mean in means_df.collect()} == {0.15}


def test_field_pattern_accepts_only_unquoted_or_fully_quoted_fields(check):
    valid = ("", "a b", '""', '"a;b"', '"a""b"', "a\\", '"' * 100_000)
    invalid = ('a"', '"a', '"a"b', ' "a"', "a;b", '"' * 100_001)
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(lambda field: matches_fully(field, any_field_pattern(";")), cases)


@pytest.mark.parametrize("mark", [";", ",", "|"])
def test_split_fields_ignores_quoted_delimiters(check, mark):
    cases = {
        f"a{mark} b {mark}c": ["a", " b ", "c"],
        f'{mark}""{mark}': [None, None, None],
        f'"a{mark}b"{mark}"""q"""{mark}': [f"a{mark}b", '"q"', None],
        f'{mark}"{mark}""{mark}"{mark}😀': [None, f'{mark}"{mark}', "😀"],
    }
    check(lambda line: transform(split_fields(line, mark, 3), field_text), cases)


def test_line_parses_if_and_only_if_well_formed(spark):
    texts = [
        "".join(chars) for length in range(9) for chars in product('a";', repeat=length)
    ]
    field_values = {
        '"' + text.replace('"', '""') + '"': text for text in texts if len(text) <= 5
    }
    field_values.update({"a" * length: "a" * length for length in range(8)})
    expected = {
        f"{left};{right}": [field_values[left] or None, field_values[right] or None]
        for left, right in product(field_values, repeat=2)
        if len(left) + len(right) < 8
    }
    line = col("line")
    pattern = any_field_pattern(";")
    lines_df = make_df(spark, "line string", zip(texts)).where(
        matches_fully(line, f"{pattern};{pattern}")
    )
    fields_df = lines_df.select(line, transform(split_fields(line, ";", 2), field_text))
    assert dict(fields_df.collect()) == expected
