"""String expressions for removing quotes, mapping codes and parsing numbers."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    replace,
    try_element_at,
    when,
)

# Stricter than a cast, which would also accept "NaN", "1e3" or "12d".
NUMBER_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"


def digits_pattern(max_digits: int) -> str:
    """Return a regex matching one to ``max_digits`` ASCII digits."""
    return f"[0-9]{{1,{max_digits}}}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def unquote(text: Column) -> Column:
    """Remove all double quotes from the string."""
    return replace(text, lit('"'))


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column from a small dictionary."""
    return create_map(*map(lit, chain.from_iterable(mapping.items())))


def map_codes(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the entire string in ``mapping``, leaving unmatched values unchanged."""
    return coalesce(try_element_at(literal_map(mapping), text), text)


def replace_substrings(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each code, even inside a word, in ``replacements`` order.

    Each replacement operates on the output of the previous one, so a code that contains an earlier
    code never matches.
    """
    for code, replacement in replacements.items():
        text = replace(text, lit(code), lit(replacement))
    return text


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double, allowing leading and trailing spaces."""
    return when(matches_fully(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_digits(text: Column, max_digits: int = 9) -> Column:
    """Parse a string of one to ``max_digits`` digits as an integer; anything else becomes null."""
    integer_type = "int" if max_digits <= 9 else "bigint"
    return when(
        matches_fully(text, digits_pattern(max_digits)), text.try_cast(integer_type)
    )
