"""Test that chunked token counts match the tokenizer libraries' counts for unsplit texts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from creditforge.llm.tokens import split_at_safe_boundaries, count_tokens
from tests.llm.support import prose, make_texts_df
from tests.support import assert_same_rows, get_physical_plan

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\0",
    "▁",
]
TEXT_FRAGMENTS += [
    "the",
    "'s",
    "'",
    "é",
    "à",
    "e\u0301",
    "12",
    ".",
    "日本",
    "😀",
    "<|endoftext|>",
    "<s>",
    "Σ",
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(6_000)
    ]
    texts += [None, prose(1, 60_000, "de"), "ab" * 20_000]
    return [*enumerate(texts), (0, texts[0]), (None, "no id")]


def make_reference_token_counter(path: Path):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, rows, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    count = make_reference_token_counter(path)
    expected = [
        (id_, len((text or "").encode()), count(text or "")) for id_, text in rows
    ]
    assert_same_rows(
        count_tokens(make_texts_df(spark, rows), str(path)).collect(), expected
    )


def test_texts_are_not_split_when_tokens_can_span_spaces(spark, tmp_path):
    tokens = ["o", "f", " ", "t", "f "]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, [("f", " ")])
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/spanning.json")
    counts = count_tokens(
        make_texts_df(spark, [(1, "of to")]), f"{tmp_path}/spanning.json"
    )
    assert counts.collect() == [(1, 5, 4)]


def test_chunks_are_short_and_concatenate_to_original_text():
    texts = ["", "a b  c d ", " e", prose(1, 5_000)]
    chunks, offsets = split_at_safe_boundaries(pa.array(texts))
    chunks_by_text = [
        chunks[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert chunks_by_text[:3] == [[], ["a", " b  c", " d "], [" e"]]
    assert (
        "".join(chunks_by_text[3]) == texts[3] and max(map(len, chunks_by_text[3])) < 30
    )


def test_count_tokens_does_not_shuffle(spark, sample_corpus):
    plan = get_physical_plan(
        count_tokens(spark.read.parquet(f"{sample_corpus}/documents.parquet"))
    )
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match=r"\.json or \.model"):
        count_tokens(make_texts_df(spark, []), "vocabulary.txt")
