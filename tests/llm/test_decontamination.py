"""Tests for contamination detection and Smith-Waterman alignment, using synthetic benchmarks."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from creditforge.llm.decontamination import (
    EDIT,
    MATCH,
    MatchSettings,
    find_benchmark_matches,
    flag_contaminated,
    smith_waterman,
)
from creditforge.operators.sizing import ROWS_PER_TASK_SETTING
from tests.llm.support import replace_words, prose, make_texts_df, generate_words
from tests.support import assert_same_rows, make_df, settings

ITEMS = {
    1: prose(901, 40),
    2: prose(902, 14, "de"),
    3: prose(903, 300),
    4: prose(904, 20, "ru"),
}
WORDS = ITEMS[1].split()
# Each case is (injected passage, expected item ID, expected score).
CONTAMINATION_CASES = [
    (ITEMS[1], 1, 1.0),
    (
        replace_words(ITEMS[1], range(4, 39, 5)),
        1,
        (33 * MATCH - 7 * EDIT) / (40 * MATCH),
    ),
    (" ".join([*WORDS[:9], "extra", "words", *WORDS[9:20], *WORDS[23:]]), 1, 69 / 80),
    ("\n".join(f"“{word}”" for word in WORDS), 1, 1.0),
    (ITEMS[2], 2, 1.0),
    (" ".join(ITEMS[3].split()[100:115]), 3, 15 / 300),
    (ITEMS[4].upper(), 4, 1.0),
]


def make_items_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def reference_alignment_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i][j] + (MATCH if item_word == passage_word else -EDIT)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - EDIT, scores[i + 1][j] - EDIT
            )
    return max(map(max, scores))


def test_smith_waterman_matches_reference():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, passage = (rng.integers(5, size=rng.integers(size)) for size in (12, 30))
        score, item_end, passage_end = smith_waterman(item, passage)
        assert score == reference_alignment_score(item, passage)
        assert score == reference_alignment_score(
            item[:item_end], passage[:passage_end]
        )


@pytest.mark.parametrize(
    "rows_per_task", ["2000000", "50"], ids=["broadcast", "salted"]
)
def test_finds_exact_and_fuzzy_matches_at_correct_offsets(spark, rows_per_task):
    texts = [f"é 1 2 3 {passage} 4 5 6" for passage, _, _ in CONTAMINATION_CASES]
    texts += [" ".join(WORDS[:8]), " ".join(sorted(WORDS)), *map(prose, range(60))]
    with settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        docs_df = make_texts_df(spark, enumerate(texts))
        matches = sorted(
            find_benchmark_matches(
                docs_df, make_items_df(spark, ITEMS.items())
            ).collect()
        )
    expected = [
        (doc_id, item_id, score)
        for doc_id, (_, item_id, score) in enumerate(CONTAMINATION_CASES)
    ]
    assert_same_rows(
        [(row.doc_id, row.item_id, row.score) for row in matches], expected
    )
    for row, (passage, _, _) in zip(matches, CONTAMINATION_CASES, strict=True):
        assert texts[row.doc_id][row.start : row.end] == re.sub(
            r"^\W+|\W+$", "", passage
        )


@pytest.mark.parametrize(
    ("matching", "recall"),
    [(MatchSettings(), 0.99), (MatchSettings(max_chance=0), 0.97)],
    ids=["rare words", "common words only"],
)
def test_seeded_search_recall_against_brute_force(spark, matching, recall):
    rng = random.Random(1)
    items = [generate_words(900 + n, 14 + 5 * n) for n in range(8)]

    def perturb(item: list[str], edit_rate: float) -> list[str]:
        edits = (
            rng.choice([["x"], [], [w, "x"]]) if rng.random() < edit_rate else [w]
            for w in item
        )
        return [word for edit in edits for word in edit]

    docs = [
        generate_words(n, 30) + perturb(items[n % 8], n / 400) + generate_words(-n, 30)
        for n in range(240)
    ]
    expected = {
        (doc_id, item_id, score / (MATCH * len(item)))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, doc))
        >= MATCH * min(len(item) / 2, 13)
    }
    doc_rows, item_rows = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    matches_df = find_benchmark_matches(
        make_texts_df(spark, doc_rows), make_items_df(spark, item_rows), matching
    )
    actual = set(matches_df.select("doc_id", "item_id", "score").collect())
    assert actual <= expected and len(actual) >= recall * len(expected) > 150
    # Half of an item's trigrams are seeds, so a match sharing half plus two cannot be missed.
    for doc_id, item_id, _ in expected - actual:
        doc_trigrams, item_trigrams = (
            set(zip(w, w[1:], w[2:])) for w in (docs[doc_id], items[item_id])
        )
        assert len(doc_trigrams & item_trigrams) < len(item_trigrams) // 2 + 2


def test_finds_matches_without_shared_trigrams(spark):
    item = generate_words(905, 32)
    with_substitutions = ["x" if i % 3 == 2 else word for i, word in enumerate(item)]
    with_deletions = [word for i, word in enumerate(item) if i % 3 != 2]
    with_insertions = [f"{word} x" if i % 2 else word for i, word in enumerate(item)]
    texts = [
        " ".join(variant)
        for variant in (with_substitutions, with_deletions, with_insertions)
    ]
    docs_df = make_texts_df(spark, enumerate(texts))
    items_df = make_items_df(spark, [(1, " ".join(item))])
    scores = [
        reference_alignment_score(item, text.split()) / (MATCH * len(item))
        for text in texts
    ]
    matches_df = find_benchmark_matches(docs_df, items_df).select("doc_id", "score")
    assert_same_rows(matches_df.collect(), list(enumerate(scores)))


def test_reports_earliest_best_match_among_distant_occurrences(spark):
    filler = "filler " * 20_000
    item_text = ITEMS[1].rstrip(".")
    text = filler.join(
        f"{passage} "
        for passage in (replace_words(item_text, [5, 20]), item_text, item_text)
    )
    docs_df = make_texts_df(spark, [(1, text)])
    items_df = make_items_df(spark, ITEMS.items())
    (match,) = find_benchmark_matches(docs_df, items_df).collect()
    assert (match.score, match.start, match.end - len(item_text)) == (
        1.0,
        *[text.index(item_text)] * 2,
    )


@pytest.mark.parametrize(
    "setting", ["min_score", "min_words", "seed_words", "min_seeds"]
)
def test_match_settings_reject_zero_thresholds(setting):
    with pytest.raises(ValueError):
        MatchSettings(**{setting: 0})


def test_detects_item_leaked_into_a_third_of_corpus(spark):
    leaked_text = replace_words(ITEMS[1], range(3, 40, 4))
    texts = [f"{prose(n, 30)} {leaked_text if n % 3 == 0 else ''}" for n in range(900)]
    flagged_df = flag_contaminated(
        make_texts_df(spark, enumerate(texts)), make_items_df(spark, ITEMS.items())
    )
    assert sorted(row.doc_id for row in flagged_df.collect() if row.contaminated) == [
        *range(0, 900, 3)
    ]


def test_handles_edge_case_documents_and_items(spark):
    items = [
        *ITEMS.items(),
        (9, ITEMS[1].upper()),
        (5, None),
        (6, ""),
        (7, "a b"),
        (None, "x y z"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (None, ITEMS[1]),
        (4, f"{ITEMS[2]} {ITEMS[1]} " * 3),
    ]
    docs += [(5, f"{prose(1, 100_000)} {ITEMS[4]}")] * 2 + [
        (5, "clean"),
        (6, "X, y: z!"),
    ]
    expected = [(doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3, 5)]
    expected += [(None, True, 1, 1, 1.0), (4, True, 2, 1, 1.0), (6, True, 1, None, 1.0)]
    expected += [(5, True, 1, 4, 1.0)] * 2
    flagged_df = flag_contaminated(
        make_texts_df(spark, docs), make_items_df(spark, items)
    )
    assert_same_rows(flagged_df.collect(), expected)
