"""Compare the indexed URL filter with brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from creditforge.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    keyword_rules,
    build_rule_index,
    create_rule_table,
)
from creditforge.operators.sizing import ROWS_PER_TASK_SETTING
from tests.support import assert_same_rows, make_df, get_physical_plan, settings

PAGES_DDL = "page_id bigint, url string"
RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "Shop.org", "/en/1"),
    Rule(BLOCK, "ads.com"),
    Rule(ALLOW, "ads.com", "/a+b(", priority=2),
    Rule(BLOCK, "*", "/*.exe^", priority=1),
    Rule(BLOCK, "sh*"),
    Rule(ALLOW, "com", "/en"),
    Rule(BLOCK, "com", "/e*"),
    *keyword_rules(["ads"]),
]


def wildcards_to_regex(pattern: str, star_regex: str) -> str:
    replacements = {"*": star_regex, "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
    return "".join(replacements.get(char, re.escape(char)) for char in pattern)


def reference_url_verdict(page_id: int | None, url: str | None) -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + rest
    domains = [host, *(host[i + 1 :] for i in range(len(host)) if host[i] == ".")]
    matches = [
        (rule.priority, len(name), rule.verdict == BLOCK, name, rule.verdict)
        for rule in RULES
        for name in [rule.host.lower() + rule.path]
        if any(
            re.fullmatch(wildcards_to_regex(rule.host.lower(), ".*"), domain, re.S)
            for domain in domains
        )
        and re.match(wildcards_to_regex(rule.path, ".*"), path, re.S)
    ]
    priority, _, _, name, verdict = max(matches, default=(None, 0, 0, None, ALLOW))
    return page_id, host, path, name, verdict, priority


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(1)
    host_parts = ["shop", "SHOP", "ads", "roads", "É", ".", ".", "-", ":80", "\n"]
    path_parts = [
        "/",
        "/",
        "/en",
        "/EN",
        "/1",
        "2",
        "/a+b(",
        ".exe",
        "?",
        "#",
        "://",
        "\n",
    ]
    urls = [
        rng.choice(["http://", "HTTPS://", "://", ""])
        + "".join(rng.choices(host_parts, k=rng.randrange(4)))
        + rng.choice([".org", "org", ".com", ""])
        + "".join(rng.choices(path_parts, k=rng.randrange(5)))
        for _ in range(6_000)
    ]
    edge_cases = [
        (0, urls[0]),
        (0, "x://shop.org/en/12"),
        (None, "x://org/"),
        (1, None),
    ]
    return [*enumerate(urls), *edge_cases]


@pytest.mark.parametrize(
    "rows_per_task", ["2000000", "40"], ids=["broadcast", "salted"]
)
def test_verdicts_match_brute_force_reference(spark, pages, rows_per_task):
    rules_df = create_rule_table(
        spark, [*RULES, RULES[0], Rule(BLOCK, None), Rule(None, "com")]
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        actual = apply_url_rules(make_df(spark, PAGES_DDL, pages), rules_df).collect()
    assert_same_rows(actual, [reference_url_verdict(*page) for page in pages])
    assert len({row.rule for row in actual}) == len(RULES)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = [
        "",
        "",
        "",
        "",
        "org",
        "org",
        "org",
        "en",
        "en",
        "shop",
        "com",
        "ads",
        "ads",
    ]
    rules_df = create_rule_table(spark, RULES[:3] + RULES[4:6])
    index_df = build_rule_index(rules_df, make_df(spark, "token string", zip(tokens)))
    expected = {"org/": "org", "shop.org/en/1": "shop", "ads.com": "com"}
    expected |= {"*/*.exe^": "exe", "sh*": ""}
    assert dict(index_df.select("rule", "token").collect()) == expected


def test_uses_default_verdict_when_there_are_no_rules(spark):
    result = apply_url_rules(
        make_df(spark, PAGES_DDL, [(1, "x://a/b?c")]),
        create_rule_table(spark, []),
        BLOCK,
    )
    assert result.collect() == [(1, "a", "/b", None, BLOCK, None)]


def test_plan_has_one_shuffle_and_no_python_udf_or_nested_loop_join(
    spark, sample_corpus
):
    pages_df = spark.read.parquet(f"{sample_corpus}/pages.parquet")
    plan = get_physical_plan(apply_url_rules(pages_df, create_rule_table(spark, RULES)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|html", plan)
