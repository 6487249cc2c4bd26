"""URL filtering against a table of allow and block rules, using built-in Spark expressions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by one
token that any matching URL must contain, choosing the token that is rarest among the URLs. Joining a
URL's tokens to this index yields a few candidate rules, and only their regexes are evaluated.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from creditforge.operators.joins import lookup_join
from creditforge.sources.workspace import materialize_scratch_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# Skip tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Added to every URL as the fallback join key for rules with no complete token.
_CATCH_ALL_TOKEN = ""
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any characters and ``^`` matches an alphanumeric token boundary.
    Only the path is case-sensitive. The matching rule with the highest ``priority`` wins. Ties go to
    the longest rule, then to block rules, then to the name (host plus path) that sorts last.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def keyword_rules(
    keywords: Iterable[str], verdict: str = BLOCK, priority: int = -1
) -> list[Rule]:
    """Build rules that match keywords as whole host tokens: ``ads`` does not match ``roads``."""
    return [Rule(verdict, f"*^{word}^*", priority=priority) for word in keywords]


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert rules to the DataFrame expected by :func:`apply_url_rules`."""
    field_types = pa.string(), pa.string(), pa.string(), pa.int32()
    schema = pa.schema(zip(Rule._fields, field_types, strict=True))
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if absent."""
    return _ascii_lower(_null_to_empty(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)))


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment; empty if there is no host."""
    return _null_to_empty(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Match each URL against a rule table of any size that has the columns of :class:`Rule`.

    Returns one row per input row: its id, ``host``, ``path``, the winning ``rule``, its ``priority``
    and the ``verdict``. If no rule matches, rule and priority are null and the verdict is
    ``default``. URLs that are null or lack ``://`` get an empty host and path. Null ids and
    duplicate rows are preserved. Rules with a null host or verdict are ignored; a null rule path
    is treated as empty and a null priority as 0.
    """
    urls = pages.select(
        col(id_column).alias("id"),
        concat(url_host(url_column), url_path(url_column)).alias("address"),
    )
    tokens = regexp_extract_all(_ascii_lower("address"), lit(_TOKEN_PATTERN), 0)
    tokens = explode(array_append(array_distinct(tokens), _CATCH_ALL_TOKEN))
    url_tokens = urls.select("address", tokens.alias("token"))
    index = materialize_scratch_table(build_rule_index(rules, url_tokens), "rule-index")

    rank = struct(
        "priority", length("rule"), col("verdict") == BLOCK, "rule", "verdict"
    )
    # If the index is broadcast, this is the only shuffle: the next groupBy reuses its partitioning.
    unique_urls = urls.groupBy("id", "address").agg(count("*").alias("n_rows"))
    candidates = lookup_join(
        unique_urls.withColumn("token", tokens), index, "token", "left"
    )
    best_match = F.max(when(regexp_like("address", col("pattern")), rank))
    verdicts = candidates.groupBy("id", "address", "n_rows").agg(
        best_match.alias("winner")
    )
    host = substring_index("address", "/", 1)
    return verdicts.withColumn("copy", explode(sequence(lit(1), "n_rows"))).select(
        col("id").alias(id_column),
        host.alias("host"),
        substr("address", length(host) + 1).alias("path"),
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        "winner.priority",
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build each rule's regex ``pattern`` and index it by its ``token`` found in the fewest URLs."""
    host = _ascii_lower("host")
    path = _null_to_empty(col("path"))
    path_or_end = when(path == "", r"(?:/|\z)").otherwise(
        _wildcards_to_regex(path, ".*")
    )
    subdomains = when(host.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    pattern = concat(
        lit(r"(?s)\A"), subdomains, _wildcards_to_regex(host, "[^/]*"), path_or_end
    )
    rule_text = _ascii_lower(
        concat(host, when(path == "", "/").otherwise(path), lit("*"))
    )
    tokens = array_append(
        regexp_extract_all(rule_text, lit(_WHOLE_TOKEN_PATTERN), 0), _CATCH_ALL_TOKEN
    )
    candidates = rules.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        zeroifnull("priority").alias("priority"),
        pattern.alias("pattern"),
        explode(tokens).alias("token"),
    )
    rule_tokens = materialize_scratch_table(
        candidates.select("token").distinct(), "rule-tokens"
    )
    counts = (
        lookup_join(url_tokens.select("token"), rule_tokens, "token")
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    rarest_token = min_by("token", sort_key).alias("token")
    with_counts = candidates.join(counts, "token", "left")
    return with_counts.groupBy("rule", "verdict", "priority", "pattern").agg(
        rarest_token
    )


def _wildcards_to_regex(pattern: Column, star_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN)),
        lit("*"),
        lit(star_regex),
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
