"""Tests that scratch tables are cleaned up when their scope exits and all other data is preserved."""

from __future__ import annotations

from pathlib import Path

import pytest

from creditforge.cli import main
from creditforge.concurrency import map_concurrently
from creditforge.sources.bank import CsvBank
from creditforge.sources.layouts import LOAN
from creditforge.sources.tables import StoredTable
from creditforge.sources.workspace import (
    make_unique_path,
    materialize_with_cleanup,
    materialize_scratch_table,
    get_shared_folder,
    temporary_scratch,
)
from creditforge.streaming.runner import StreamOptions, read_stream, run_stream
from tests.odd_bank import generate_edge_case_tables


@pytest.fixture
def new_purposes(spark):
    """Return a callable listing the purpose prefixes of shared folder entries added by the test."""
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in set(shared_dir.iterdir()) - existing_paths
    )


def test_temporary_scratch_removes_only_its_own_tables(spark, new_purposes):
    earlier_df = materialize_scratch_table(spark.range(1), "earlier")
    with temporary_scratch(spark):
        outer_df = materialize_scratch_table(spark.range(2), "outer")
        with temporary_scratch(spark):
            map_concurrently(
                spark,
                lambda name: materialize_scratch_table(outer_df, name),
                ["one", "other"],
            )
            table = StoredTable(spark, make_unique_path(spark, "stored")).replace(
                outer_df
            )
        assert new_purposes() == ["earlier", "outer", "stored"]
    assert new_purposes() == ["earlier", "stored"]
    assert (earlier_df.count(), table.read().count()) == (1, 2)


def test_temporary_scratch_cleans_up_on_exception(spark, new_purposes):
    with pytest.raises(KeyError), temporary_scratch(spark):
        materialize_scratch_table(spark.range(1), "abandoned")
        raise KeyError
    assert new_purposes() == []


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates(
    spark, new_purposes
):
    result_df = materialize_with_cleanup(
        spark, lambda: materialize_scratch_table(spark.range(3), "step"), "result"
    )
    assert new_purposes() == ["result"] and result_df.count() == 3


def test_parsed_csv_remains_readable_after_scratch_cleanup(spark, tmp_path):
    (tmp_path / LOAN.file_name).write_text(
        f"{LOAN.header}\n{LOAN.separator.join('1234567')}\n"
    )
    bank = CsvBank(spark, str(tmp_path))
    with temporary_scratch(spark):
        bank.read(LOAN)
    assert len(bank.read(LOAN).collect()) == 1


def test_stream_removes_scratch_tables_after_each_batch(
    spark, rearranged_odd_bank, tmp_path, new_purposes
):
    options = StreamOptions(files_per_batch=1)
    purposes_per_batch = []

    def write_batch(table, batch_df, batch_id):
        table.append(materialize_scratch_table(batch_df, "batch"), batch_id)
        purposes_per_batch.append(new_purposes())

    result_df = run_stream(
        read_stream(spark, rearranged_odd_bank, LOAN, options),
        write_batch,
        tmp_path,
        options,
    )
    assert purposes_per_batch == [["batch"]] * 3 and new_purposes() == []
    assert result_df.count() == len(generate_edge_case_tables()[LOAN])


def test_cli_run_writes_output_and_removes_scratch_tables(
    spark, odd_bank, tmp_path, new_purposes
):
    main(
        [
            "run",
            "connected_account_groups",
            "--source",
            odd_bank,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert new_purposes() == [] and not spark.read.parquet(f"{tmp_path}/out").isEmpty()
