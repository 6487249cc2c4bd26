"""Strict parsing of CSV lines.

A field is either unquoted, with no quotes or separators, or enclosed in double quotes with embedded
quotes doubled. ``from_csv`` silently repairs malformed lines, but loaders must detect them in order
to quarantine them, so the grammar is defined as a regex. Possessive quantifiers keep matching
linear and avoid stack overflows on long fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)


def any_field_pattern(separator: str) -> str:
    """Return a regex matching any well-formed field."""
    return f'(?:"(?:[^"]++|"")*+"|[^"{re.escape(separator)}]*+)'


def field_pattern(content_pattern: str, allow_empty: bool) -> str:
    """Return a regex for a quoted or unquoted field whose value matches ``content_pattern``.

    ``content_pattern`` must not match quotes or separators.
    """
    value_pattern = (
        f"(?:{content_pattern})?" if allow_empty else f"(?:{content_pattern})"
    )
    return f'(?:"{value_pattern}"|{value_pattern})'


def split_fields(line: Column, separator: str, n_fields: int) -> Column:
    """Split a line known to contain ``n_fields`` fields, preserving their quotes.

    Only lines with extra separators can have one inside quotes; all others use a plain split.
    """
    separator_pattern = re.escape(separator)
    field_regex = lit(f"({any_field_pattern(separator)}){separator_pattern}")
    quote_aware_split = regexp_extract_all(concat(line, lit(separator)), field_regex, 1)
    has_extra_separators = substring_index(line, separator, n_fields) != line
    return when(has_extra_separators, quote_aware_split).otherwise(
        split(line, separator_pattern)
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unquoted = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
