"""Detect and redact secrets and related credential components in text.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are always reported. Weak patterns, such as a username, a host or a high-entropy string, are common
in harmless text. They are reported only if an interval join finds a complementary component
nearby, in the same paragraph or configuration section.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from creditforge.llm.batches import Columns, map_texts
from creditforge.llm.documents import select_keyed_texts, join_decisions
from creditforge.llm.spans import MASK, SPANS_SCHEMA, mask_spans
from creditforge.sources.workspace import materialize_scratch_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum number of characters between two components of the same credential.
MAX_PAIR_DISTANCE = 200
_MIN_BITS_PER_CHARACTER = 3.5


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for a credential component. The regex must behave the same in Python and RE2."""

    kind: str
    role: str
    is_strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of the leftmost non-overlapping matches that pass ``accepts``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if self.accepts(match):
                yield match.span("part" if "part" in match.re.groupindex else 0)


def _has_high_entropy(match: re.Match) -> bool:
    value = match[0]
    char_probs = (count / len(value) for count in Counter(value).values())
    is_mixed = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        is_mixed
        and -sum(p * math.log2(p) for p in char_probs) >= _MIN_BITS_PER_CHARACTER
    )


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_VALUE_CHAR_PATTERN}+)",
        lambda match: len(match[1]) >= 6,
    ),
    CredentialPattern("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, True, r"[0-9a-f]{24,}"),
    CredentialPattern(
        "private_key",
        SECRET,
        True,
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\r\n ]*-----END [A-Z ]*KEY-----|(?:\r?\n[A-Za-z0-9+/=]{16,})*)",
    ),
    CredentialPattern(
        "vendor_token",
        SECRET,
        True,
        r"\b(?:gh[opsu]_|xox[abp]-|sk_live_)[A-Za-z0-9-]{20,}",
    ),
    CredentialPattern(
        "url_login",
        SECRET,
        True,
        r"://(?P<part>[A-Za-z0-9._~%+-]+:[A-Za-z0-9._~%+!$&*=-]+)@",
    ),
    CredentialPattern(
        "random", SECRET, False, r"[A-Za-z0-9+/_-]{24,}=*", _has_high_entropy
    ),
    CredentialPattern(
        "short_assign",
        SECRET,
        False,
        rf"(?i:\b(?:pwd|pass|pin|auth)|_key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{4,}}",
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        False,
        rf"(?i:user(?:name)?|login|(?:client|app|key)_?id|account_?sid){_ASSIGNMENT_PATTERN}[A-Za-z0-9_.@-]{{2,}}",
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        False,
        rf"://(?:[A-Za-z0-9._~%+!$&*=:-]+@)?(?P<part>{_HOST_PATTERN})",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}",
    ),
)
KINDS = tuple(pattern.kind for pattern in CREDENTIAL_PATTERNS)

_ANY_SECRET_PATTERN = "|".join(
    rule.pattern.replace("?P<part>", "")
    for rule in CREDENTIAL_PATTERNS
    if rule.is_strong or rule.role == SECRET
)
# A scope ends at a blank line or before a section header such as [default].
_SCOPE_END_PATTERN = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")
_PARTS_SCHEMA = "parts array<struct<number: int, scope: int, start: int, end: int>>"
_JOIN_COLUMNS = ("key", "scope", "bin", "side")


def find_secrets(
    docs: DataFrame,
    reach: int = MAX_PAIR_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, detected credential ``spans`` and ``key`` of every row.

    Spans are sorted by start offset, then by :data:`CREDENTIAL_PATTERNS` order. Spans of different
    kinds may overlap. A weak secret requires an identifier or endpoint within ``reach`` characters,
    and a weak identifier or endpoint requires a secret. Null or empty texts have no spans. Rows
    with a null id are still scanned, and duplicate rows get identical spans.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    scanned = materialize_scratch_table(
        map_texts(texts, _scan, _PARTS_SCHEMA), "credential-parts"
    )
    parts = scanned.select("key", inline("parts"))
    is_strong = _part_matches(lambda pattern: pattern.is_strong)
    reported_parts = parts.where(is_strong).unionByName(
        _filter_paired_weak_parts(parts.where(~is_strong), parts, reach)
    )

    def to_span(part: Column) -> Column:
        return struct(lit(list(KINDS))[part["number"]], part["start"], part["end"])

    sorted_parts = array_sort(collect_set(struct("start", "number", "end")))
    doc_spans = reported_parts.groupBy("key").agg(
        transform(sorted_parts, to_span).cast(SPANS_SCHEMA).alias("spans")
    )
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    return (
        scanned.select("key")
        .join(doc_spans, "key", "left")
        .select(col("key.id").alias(id_column), spans.alias("spans"), "key")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    reach: int = MAX_PAIR_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Mask the spans detected by :func:`find_secrets`, preserving all rows and columns.

    If given, ``length_column`` is set to the new character count. Rows without secrets are unchanged.
    """
    doc_spans = find_secrets(docs, reach, id_column, text_column).where(
        size("spans") > 0
    )
    doc_spans = doc_spans.select("key", "spans").distinct()
    joined = join_decisions(docs, doc_spans, "left", id_column, text_column)
    doc = col("doc")
    joined = joined.withColumn("text", mask_spans(doc[text_column], col("spans"), mask))
    redacted_doc = doc.withField(text_column, col("text"))
    if length_column:
        length = when(isnull("spans"), doc[length_column]).otherwise(F.length("text"))
        redacted_doc = redacted_doc.withField(length_column, length)
    return joined.select(redacted_doc.alias("doc")).select("doc.*")


def _scan(texts: pa.Array) -> Columns:
    """Extract credential components, prefiltering in one RE2 pass so Python scans only candidates."""
    parts_by_text = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(pc.match_substring_regex(texts, _ANY_SECRET_PATTERN)):
        text = texts[index].as_py()
        scope_ends = [match.start() for match in _SCOPE_END_PATTERN.finditer(text)]
        parts_by_text[index] = [
            (pattern_idx, bisect_right(scope_ends, start), start, end)
            for pattern_idx, pattern in enumerate(CREDENTIAL_PATTERNS)
            for start, end in pattern.find(text)
        ]
    return [parts_by_text]


def _filter_paired_weak_parts(
    weak_parts: DataFrame, parts: DataFrame, reach: int
) -> DataFrame:
    """Return the weak matches that have a complementary component within ``reach`` characters.

    Both sides are exploded into the offset bins they cover. This turns the interval join into an
    equi-join, so only nearby matches are compared, even in a very large password dump.
    """

    def explode_bins(df: DataFrame, margin: int, side: Column) -> DataFrame:
        start = col("start") - margin
        end = col("end") + margin
        bins = sequence(*(floor(offset / (2 * reach + 1)) for offset in (start, end)))
        return df.withColumn("bin", explode(bins)).withColumn("side", side)

    is_secret = _part_matches(lambda pattern: pattern.role == SECRET)
    weak_binned = explode_bins(weak_parts, reach, ~is_secret).alias("weak")
    other_binned = explode_bins(parts, 0, is_secret).alias("other")
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}") for name in _JOIN_COLUMNS
    ]
    gap = greatest("weak.start", "other.start") - least("weak.end", "other.end")
    # Overlapping matches are the same string matched by two patterns, so they do not form a pair.
    return weak_binned.join(
        other_binned, [*key_conditions, gap.between(0, reach)], "left_semi"
    ).select(weak_parts.columns)


def _part_matches(predicate: Callable[[CredentialPattern], bool]) -> Column:
    return col("number").isin(
        [
            index
            for index, pattern in enumerate(CREDENTIAL_PATTERNS)
            if predicate(pattern)
        ]
    )
