"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds all candidate anchors: at signs, plus signs, digits, URL schemes
and keywords. A small parser for each kind of PII then expands its anchor in both directions and
validates the match. Regexes are only matched at anchors, so run time is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, when

from creditforge.llm.batches import Columns, as_text, map_texts
from creditforge.llm.spans import MASK, SPANS_SCHEMA, mask_ranges


@dataclass(frozen=True)
class PiiParser:
    """Parser for one kind of PII around its anchors in ASCII-lowercased text.

    It scans left from the anchor's start over the characters in ``leading``, then matches ``shape``
    at that position. The span is the ``data`` capture group if present, otherwise the full match.
    """

    kind: str
    anchors: tuple[str, ...]
    leading: str
    shape: re.Pattern
    is_valid: Callable[[str], bool] = bool

    def read(self, text: str, anchor_start: int, min_start: int) -> re.Match | None:
        """Match the pattern around the anchor, starting no earlier than ``min_start``."""
        start = anchor_start
        while start > min_start and text[start - 1] in self.leading:
            start -= 1
        return self.shape.match(text, start)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip_address(value: str) -> bool:
    octets = (part.lstrip("0").zfill(3) for part in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(value: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_iban(value: str) -> bool:
    """Check for 15 to 34 characters with a valid ISO 13616 mod-97 checksum."""
    compact = value.replace(" ", "")
    as_number = "".join(
        str(int(character, 36)) for character in compact[4:] + compact[:4]
    )
    return 15 <= len(compact) <= 34 and int(as_number) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    data_pattern: str,
    is_valid: Callable[[str], bool] = bool,
) -> PiiParser:
    """Build a parser for PII that can only be identified by a preceding keyword."""
    prefix_pattern = (
        rf"\b(?:{'|'.join(keywords)})(?: (?:number|no|nr|is))*[.:#= ]{{1,4}}"
    )
    return PiiParser(
        kind,
        keywords,
        "",
        re.compile(rf"{prefix_pattern}(?P<data>{data_pattern})\b", re.ASCII),
        is_valid,
    )


_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]++"
_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
_OBFUSCATED_AT_TOKENS = ("[at]", "(at)", " [at]", " (at)")
_STREET_SUFFIXES = (
    "street",
    "avenue",
    "road",
    "boulevard",
    "lane",
    "drive",
    "st",
    "ave",
    "rd",
    "blvd",
)

PARSERS = (
    PiiParser(
        "email",
        ("@",),
        _EMAIL_LOCAL_CHARS,
        re.compile(
            rf"[{_EMAIL_LOCAL_CHARS}]++@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})+"
        ),
    ),
    PiiParser(
        "ip",
        tuple(f"{digit}." for digit in string.digits),
        string.digits,
        re.compile(r"[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    PiiParser(
        "card",
        tuple(string.digits),
        "",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    PiiParser(
        "phone",
        ("+",),
        "",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
    ),
    PiiParser(
        "spelled_email",
        _OBFUSCATED_AT_TOKENS,
        _EMAIL_LOCAL_CHARS,
        re.compile(
            rf"[{_EMAIL_LOCAL_CHARS}]++ ?[\[(]at[\])] ?{_DOMAIN_LABEL_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN})+"
        ),
    ),
    PiiParser(
        "url_user",
        ("://",),
        "",
        re.compile(r"://(?P<data>[a-z0-9._~%+-]++(:[a-z0-9._~%+!$&*=-]*+)?)@"),
    ),
    _make_keyword_parser(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        r"\(?[0-9][ ().0-9/-]{5,20}[0-9]",
        _digit_count_validator(7, 15),
    ),
    _make_keyword_parser(
        "street_address",
        ("address", "lives at", "ship to"),
        rf"[0-9]{{1,5}}[a-z]?(?: [a-z0-9.'-]{{1,30}}){{1,4}}? (?:{'|'.join(_STREET_SUFFIXES)})",
    ),
    _make_keyword_parser(
        "iban",
        ("iban",),
        r"[a-z]{2}[0-9]{2} ?[a-z0-9]{4}(?: ?(?![a-z]+\b)[a-z0-9]{1,4}+){2,7}",
        _is_iban,
    ),
    _make_keyword_parser("account", ("account", "acct"), r"[0-9](?:[ -]?[0-9]){5,19}"),
    _make_keyword_parser(
        "ssn",
        ("ssn", "social security"),
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        _is_social_security_number,
    ),
)
KINDS = tuple(parser.kind for parser in PARSERS)


def find_pii(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and detected PII ``spans``, without a shuffle.

    Spans are sorted by kind, in :data:`PARSERS` order, then by start offset. Each kind yields its
    leftmost non-overlapping matches; an invalid match is discarded without retrying its substrings.
    Spans of different kinds may overlap. Null and empty texts have no spans. Null ids and duplicate
    rows are preserved.
    """

    def scan(texts: pa.Array) -> Columns:
        return [_scan(texts)]

    texts = docs.select(col(id_column).alias("id"), as_text(text_column))
    return map_texts(texts, scan, f"spans {SPANS_SCHEMA}").withColumnRenamed(
        "id", id_column
    )


def redact_pii(
    docs: DataFrame, mask: str = MASK, text_column: str = "text"
) -> DataFrame:
    """Mask PII in the text column, preserving all rows and columns. Null texts stay null."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), _scan(texts), strict=True)
        redacted = [
            mask_ranges(text, (span[1:] for span in spans), mask)
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    text = when(isnotnull(text_column), redact(as_text(text_column)))
    return docs.withColumn(text_column, text)


def _scan(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    automaton = _build_automaton()
    return [_parse_spans(text, automaton) for text in pc.ascii_lower(texts).to_pylist()]


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and the indices of its parsers."""
    parsers_by_anchor = defaultdict(list)
    for index, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def _parse_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    last_match_ends, spans = [0] * len(PARSERS), []
    for end_index, (length, parser_indices) in automaton.iter(text):
        anchor_start = end_index + 1 - length
        for index in parser_indices:
            parser = PARSERS[index]
            min_start = last_match_ends[index]
            if anchor_start >= min_start and (
                match := parser.read(text, anchor_start, min_start)
            ):
                last_match_ends[index] = match.end()
                group = match.re.groupindex.get("data", 0)
                if parser.is_valid(match[group]):
                    spans.append((index, *match.span(group)))
    return [(KINDS[index], start, end) for index, start, end in sorted(spans)]
