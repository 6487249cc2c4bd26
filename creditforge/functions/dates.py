"""Parsing of packed YYMMDD dates, timestamps and birth numbers."""

from __future__ import annotations

import calendar
import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    get,
    lit,
    lpad,
    make_date,
    regexp_replace,
    substring,
    unix_date,
    when,
)

from creditforge.functions.text import digits_pattern, matches_fully, parse_digits

CENTURY = 19
# Range of dates that the packed format can represent.
FIRST_DAY = datetime.date(CENTURY * 100, 1, 1)
LAST_DAY = datetime.date(CENTURY * 100 + 99, 12, 31)
SECONDS_PER_DAY = 86_400
# Offset added to the month in a woman's birth number.
FEMALE_MONTH_OFFSET = 50

# Matches a valid YYMMDD date from 1900 to 1999.
PACKED_DATE_PATTERN = (
    "[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"  # days 1 to 28 of any month
    "|[0-9]{2}(?:0[13-9]|1[0-2])(?:29|30)"  # days 29 and 30 outside February
    "|[0-9]{2}(?:0[13578]|1[02])31"  # last day of 31-day months
    "|(?:0[48]|[2468][048]|[13579][26])0229"  # leap days
)

# Days per month in a non-leap year, indexed by month number (index 0 is a placeholder).
_MONTH_LENGTHS = [0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
_PACKED_TIME_PATTERN = r"[0-9]{6}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


class BirthInfo(NamedTuple):
    """Date and gender decoded from a birth number. Gender is set even if the date is invalid."""

    date: Column
    gender: Column


def packed_date(number: Column, century: int = CENTURY) -> Column:
    """Parse a YYMMDD integer as a date, with implied leading zeros: 10105 is 1901-01-05.

    This runs on every ledger row, so it uses integer arithmetic, which is much faster than string
    parsing. The expression is also kept small: Spark inlines it into filters and join keys, and
    oversized generated methods are not JIT-compiled.
    """
    year = _div(number, 10_000) + century * 100
    month = _extract_month_digits(number)
    day = number % 100
    is_leap_day = number % 40_000 == 229
    if not calendar.isleap(century * 100):
        is_leap_day &= number != 229
    is_valid_day = day.between(1, get(lit(_MONTH_LENGTHS), month)) | is_leap_day
    return when(number.between(0, 999_999) & is_valid_day, make_date(year, month, day))


def to_packed_date(date: datetime.date, century: int = CENTURY) -> int:
    """Encode a date as the inverse of :func:`packed_date`.

    Sort order is preserved, even for dates outside the century.
    """
    return (date.year - century * 100) * 10_000 + date.month * 100 + date.day


def packed_timestamp(text: Column, century: int = CENTURY) -> Column:
    """Strictly parse ``YYMMDD HH:MM:SS``, or ``YYMMDD`` for midnight, as ``timestamp_ntz``."""
    iso_text = regexp_replace(text, r"\A(..)(..)(..)", f"{century}$1-$2-$3")
    return when(
        matches_fully(text, _PACKED_TIME_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def decode_birth_number(text: Column, century: int = CENTURY) -> BirthInfo:
    """Decode a birth number using integer arithmetic.

    The input has up to six digits in YYMMDD format, with 50 added to the month for women.
    """
    number = parse_digits(text, 6)
    is_female = _extract_month_digits(number) > FEMALE_MONTH_OFFSET
    yymmdd = when(is_female, number - FEMALE_MONTH_OFFSET * 100).otherwise(number)
    return BirthInfo(packed_date(yymmdd, century), _gender_code(is_female))


def decode_birth_text(text: Column, century: int = CENTURY) -> BirthInfo:
    """Decode a birth number using substrings and Spark's date validation.

    Shares no date logic with :func:`decode_birth_number`, so the two can be cross-checked.
    """
    padded = when(matches_fully(text, digits_pattern(6)), lpad(text, 6, "0"))
    year, encoded_month, day = (substring(padded, start, 2) for start in (1, 3, 5))
    month = encoded_month.cast("int")
    is_female = month > FEMALE_MONTH_OFFSET
    month = when(is_female, month - FEMALE_MONTH_OFFSET).otherwise(month)
    yymmdd = concat(year, lpad(month.cast("string"), 2, "0"), day)
    return BirthInfo(
        packed_timestamp(yymmdd, century).cast("date"), _gender_code(is_female)
    )


def epoch_seconds(date: Column) -> Column:
    """Return Unix epoch seconds for the start of the day; negative before 1970-01-01."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY


def format_year_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``, such as ``1997-03``."""
    return substring(date.cast("string"), 1, 7)


def _extract_month_digits(number: Column) -> Column:
    return _div(number % 10_000, 100).cast("int")


def _div(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))


def _gender_code(is_female: Column) -> Column:
    return when(is_female, "F").when(~is_female, "M")
