"""Test that each pipeline stage handles its seeded cases and leaves other documents unchanged."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from creditforge.llm.queries import read_table
from creditforge.sources.workspace import materialize_scratch_table, get_shared_folder
from tests.support import assert_same_rows, losing_executors


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus) -> list[list]:
    """Return the input documents, followed by the output rows of each stage."""
    dfs = [read_table(spark, odd_corpus, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(materialize_scratch_table(stage(spark, dfs[-1], odd_corpus), name))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [(1, [*range(100, 120), 300, 301, 302]), (2, [200, 201, 304]), (3, [202])],
    ids=["quality", "duplicates", "benchmark"],
)
def test_filter_drops_expected_rows_and_leaves_others_unchanged(outputs, stage, ids):
    before = Counter(outputs[stage - 1])
    after = Counter(outputs[stage])
    assert after <= before
    assert sorted(row.doc_id for row in (before - after).elements()) == ids


def test_secrets_are_masked_in_place(outputs):
    assert len(outputs[4]) == len(outputs[3])
    (changed,) = set(outputs[4]) - set(outputs[3])
    assert changed.doc_id == 203 and changed.text.endswith('. [REDACTED]"')
    assert changed.n_chars == len(changed.text)


def test_source_mixing_upsamples_and_downsamples_whole_documents(outputs):
    epoch_counts = Counter(tuple(row)[:-1] for row in outputs[5])
    assert (
        set(epoch_counts) < set(map(tuple, outputs[4]))
        and max(epoch_counts.values()) == 3
    )
    assert all(row.epoch < epoch_counts[tuple(row)[:-1]] for row in outputs[5])
    assert len(set(outputs[5])) == len(outputs[5])


def test_pipeline_output_is_unchanged_by_executor_loss(spark, odd_corpus, outputs):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    with losing_executors(spark):
        assert_same_rows(corpus_pipeline.run(spark, odd_corpus).collect(), outputs[5])
    (new_path,) = set(shared_dir.iterdir()) - existing_paths
    assert new_path.name.startswith("source_mixing")


def test_empty_corpus_produces_empty_output(spark, empty_corpus, tmp_path):
    corpus_pipeline.main(["--source", empty_corpus, "--output", f"{tmp_path}/mix"])
    mix_df = spark.read.parquet(f"{tmp_path}/mix")
    assert mix_df.columns[-1] == "epoch" and mix_df.isEmpty()
