"""Test the CLI in-process, using the test suite's Spark session."""

from __future__ import annotations

from pathlib import Path

import pytest

from creditforge.catalogue import QUERIES
from creditforge.cli import main
from creditforge.operators.forest import Forest
from creditforge.plans.features import DUMMY_FEATURES
from creditforge.sources.layouts import LOAN
from tests.odd_bank import generate_edge_case_tables


def get_exit_status(*args: str) -> int:
    with pytest.raises(SystemExit) as exc_info:
        main(args)
    return exc_info.value.code


def test_every_job_is_listed_and_has_help(capsys):
    assert get_exit_status("run", "--help") == 0
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
    for name in QUERIES:
        assert get_exit_status("run", name, "--help") == 0


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_job_accepts_only_its_own_options(spark, odd_bank, tmp_path):
    source = ("--source", odd_bank)
    output = ("--output", f"{tmp_path}/out", "--format", "csv")
    main(["run", "balance_lookback_one_horizon", *source, "--horizon", "9", *output])
    assert spark.read.csv(f"{tmp_path}/out", header=True).columns[-3:] == [
        "min9",
        "max9",
        "mean9",
    ]
    assert get_exit_status("run", "clean_loans", *source, "--horizon", "9") == 2


def test_trains_and_saves_forest_of_requested_size(spark, odd_bank, tmp_path):
    train_args = ("train", "--source", odd_bank, "--model-path", str(tmp_path))
    main([*train_args, "--n-trees", "3", "--max-depth", "2"])
    trees = Forest.load(spark, str(tmp_path)).tree_stats(spark).collect()
    assert len(trees) == 3 and max(tree.depth for tree in trees) <= 2
    assert get_exit_status(*train_args, "--max-depth", "31") == 1


def test_forest_without_gender_feature_trains_saves_loads_and_scores(
    spark, odd_bank, tmp_path
):
    options = ("--source", odd_bank, "--model-path", f"{tmp_path}/model")
    main(["train", *options, "--n-trees", "3", "--without", "gender"])
    expected = tuple(name for name in DUMMY_FEATURES if name != "gender")
    assert Forest.load(spark, f"{tmp_path}/model").feature_names == expected
    main(["run", "score_unrated_loans", *options, "--output", f"{tmp_path}/scores"])
    assert (
        not spark.read.load(f"{tmp_path}/scores").dropna(subset="probability").isEmpty()
    )
    assert get_exit_status("train", *options, "--features", "amount", "response") == 1


def test_training_without_examples_fails_and_saves_nothing(
    spark, empty_bank, tmp_path, capsys
):
    assert (
        get_exit_status("train", "--source", empty_bank, "--model-path", str(tmp_path))
        == 1
    )
    assert "no example" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_existing_output_folder_is_not_overwritten(spark, odd_bank, tmp_path, capsys):
    (tmp_path / "notes.txt").write_text("keep")
    assert (
        get_exit_status(
            "run", "clean_loans", "--source", odd_bank, "--output", str(tmp_path)
        )
        == 1
    )
    assert "already exists" in capsys.readouterr().err
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_exported_csv_can_be_used_as_job_source(spark, odd_bank, tmp_path):
    main(["export-csv", "--source", odd_bank, "--output", f"{tmp_path}/files"])
    source = ("--source", f"csv:{tmp_path}/files", "--multi-line")
    main(["run", "table_profile", *source, "--output", f"{tmp_path}/profile"])
    counts = {
        row.table_name: row.n_rows
        for row in spark.read.load(f"{tmp_path}/profile").collect()
    }
    assert LOAN.name in counts
    assert (
        counts.items()
        <= {
            table.name: len(rows) for table, rows in generate_edge_case_tables().items()
        }.items()
    )


def test_stored_tables_can_be_shown_and_compacted(
    spark, rearranged_odd_bank, tmp_path, capsys
):
    options = (
        "--source",
        rearranged_odd_bank,
        "--target",
        str(tmp_path),
        "--files-per-batch",
        "2",
    )
    main(["run", "stream_account_balance_stats", *options])
    main(["compact", f"{tmp_path}/table"])
    capsys.readouterr()
    main(["superseded", f"{tmp_path}/table"])
    assert len(capsys.readouterr().out.splitlines()) == 2
    main(["show", f"{tmp_path}/table", "--rows", "1"])
    assert "last_balance" in capsys.readouterr().out
    assert get_exit_status("show", f"{tmp_path}/nothing") == 1
