"""Test that writes to stored tables are atomic and never delete files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from creditforge.sources import tables
from creditforge.sources.tables import StoredTable
from creditforge.sources.versions import VersionedFolder
from tests.support import assert_same_rows, make_df, get_physical_plan, stopping

DDL = "month string, id int, x double"
INITIAL_ROWS = [("1997-01", 1, 1.0), ("1997-02", 2, 2.0), ("1997-03", None, 3.0)]


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "two words" / "table"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, DDL, values)


@pytest.fixture
def table(spark, folder, rows) -> StoredTable:
    return StoredTable(spark, str(folder)).replace(rows(*INITIAL_ROWS))


def test_table_does_not_exist_until_published(spark, folder):
    table = StoredTable(spark, str(folder))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = table.create_if_missing(StructType.fromDDL(DDL)).read()
    assert table.exists() and table.is_blank()
    assert (empty_df.columns, empty_df.collect()) == (["month", "id", "x"], [])


def test_replace_can_read_from_same_table(table):
    original_df = table.read()
    table.replace(original_df.where("id = 1"))
    assert_same_rows(table.read().collect(), INITIAL_ROWS[:1])
    assert_same_rows(original_df.collect(), INITIAL_ROWS)


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, rows):
    failing = spark.range(8).select(
        when(col("id") == 7, raise_error("bad row")).cast("int")
    )
    with pytest.raises(PySparkException, match="bad row"):
        table.replace(failing.toDF("id"))
    with stopping("table"):
        table.append(rows(*INITIAL_ROWS))
    with stopping("table"):
        table.upsert(rows(("1997-01", 1, 9.0)), ["id"])
    assert_same_rows(table.read().collect(), INITIAL_ROWS)


def test_upsert_keeps_latest_row_and_matches_null_keys(table, rows):
    table.upsert(rows(("a", 1, None), ("a", None, 4.0), ("a", 5, 5.0)), ["id"])
    assert_same_rows(table.read().where("month <> 'a'").collect(), [INITIAL_ROWS[1]])
    table.upsert(rows(("b", 5, None)).select("x", "id", "month"), ["id"], batch=7)
    expected = [("a", 1, None), INITIAL_ROWS[1], ("a", None, 4.0), ("b", 5, None)]
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(table.compact().read().collect(), expected)
    assert table.last_batch() == 7


def test_upsert_writes_only_incoming_rows(spark, table, folder, rows):
    original_files = set(folder.rglob("*.parquet"))
    table.upsert(rows(("a", 1, 9.0)), ["id"])
    added_files = set(folder.rglob("*.parquet")) - original_files
    assert spark.read.parquet(*map(str, added_files)).collect() == [("a", 1, 9.0)]
    assert all(file.exists() for file in original_files)


def test_merge_rewrites_only_files_with_matching_ids(spark, folder, rows):
    def read_values_by_id(table: StoredTable) -> dict:
        return {row.id: row.x for row in table.read().collect()}

    initial_df = spark.range(0, 400, 1, 4).selectExpr(
        "'a' AS month", "int(id)", "0d AS x"
    )
    table = StoredTable(spark, str(folder)).replace(initial_df)
    original_files = set(table.read().inputFiles())
    with stopping("table"):
        table.merge(rows(("a", 399, 9.0)), "id")
    table.merge(rows(("a", 150, 1.0), ("a", 900, 2.0)), "id").merge(
        rows(("a", 5, 3.0)), "id"
    )
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert "Join" not in get_physical_plan(table.read()) and table.read().count() == 401
    assert read_values_by_id(table) == dict.fromkeys(range(400), 0.0) | {
        150: 1.0,
        900: 2.0,
        5: 3.0,
    }


def test_merge_with_file_tags_rewrites_only_tagged_files(spark, folder, rows):
    initial_df = spark.range(0, 400, 1, 4).selectExpr(
        "'a' AS month", "int(id)", "0d AS x"
    )
    table = StoredTable(spark, str(folder)).replace(initial_df)
    original_files = set(table.read().inputFiles())
    changes = [("b", 150, 1.0), ("b", 900, 2.0), ("b", None, 3.0)]
    file_tags = table.located().select("id", tables.FILE_TAG)
    merged = table.merge(rows(*changes).join(file_tags, "id", "left"), "id").read()
    assert len(original_files & set(merged.inputFiles())) == 3
    assert_same_rows(
        merged.collect(), [("a", n, 0.0) for n in range(400) if n != 150] + changes
    )


def test_merge_handles_empty_table_and_pending_upserts(table, rows):
    table.upsert(rows(("a", 1, 8.0), ("a", 5, 5.0)), ["id"]).merge(
        rows(("b", 1, 9.0)), "id"
    )
    assert_same_rows(
        table.read().collect(), [("b", 1, 9.0), ("a", 5, 5.0), *INITIAL_ROWS[1:]]
    )
    assert_same_rows(
        table.clear().merge(rows(*INITIAL_ROWS), "id").read().collect(), INITIAL_ROWS
    )


def test_empty_write_adds_no_folder(table, rows):
    files = table.read().inputFiles()
    table.merge(rows(), "id").append(rows()).upsert(rows(), ["id"], batch=3)
    assert (table.read().inputFiles(), table.last_batch()) == (files, 3)


def test_folder_count_stays_bounded_across_many_appends(spark, folder):
    table = StoredTable(spark, str(folder)).replace(spark.range(-50_000, 0))
    large_files = set(table.read().inputFiles())
    for batch in range(50):
        files = (
            table.append(spark.range(batch, batch + 1, 1, 1), batch).read().inputFiles()
        )
        assert len({file.rpartition("/")[0] for file in files}) <= tables.MAX_FOLDERS
    assert large_files < set(files)
    assert sorted(row.id for row in table.read().where("id >= 0").collect()) == list(
        range(50)
    )


def test_pending_upserts_are_compacted_at_threshold(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    assert "Join" in get_physical_plan(table.upsert(rows(("a", 1, 8.0)), ["id"]).read())
    assert "Join" not in get_physical_plan(
        table.upsert(rows(("a", 1, 9.0)), ["id"]).read()
    )
    assert_same_rows(table.read().collect(), [("a", 1, 9.0), *INITIAL_ROWS[1:]])


def test_pending_upserts_reject_key_change_and_preserve_appended_rows(table, rows):
    table.upsert(rows(("a", 1, 8.0)), ["id"])
    with pytest.raises(ValueError, match="key is id"):
        table.upsert(rows(("a", 1, 9.0)), ["month"])
    table.append(rows(("b", 1, 9.0)))
    assert_same_rows(
        table.read().collect(), [("a", 1, 8.0), ("b", 1, 9.0), *INITIAL_ROWS[1:]]
    )


def test_only_specified_partitions_are_replaced(table, rows):
    def write_partitions(values: list[tuple], only: list[str] | None = None) -> None:
        table.replace_partitions(rows(*values), "part", col("month"), only)

    with pytest.raises(ValueError, match="not stored by part"):
        write_partitions(INITIAL_ROWS, only=["1997-01"])
    write_partitions(INITIAL_ROWS)
    write_partitions(
        [("1997-01", 7, 7.0), ("1997-03", 8, 8.0)], only=["1997-01", "1997-02"]
    )
    assert_same_rows(table.read().collect(), [("1997-01", 7, 7.0), INITIAL_ROWS[2]])


def test_superseded_folders_are_safe_to_delete(table, folder, rows):
    table.replace(rows(*INITIAL_ROWS[:2])).upsert(rows(INITIAL_ROWS[2]), ["id"])
    with stopping("table"):
        table.replace(rows())
    superseded = table.superseded_folders()
    assert len(superseded) == 2
    for name in superseded:
        shutil.rmtree(folder / name)
    assert_same_rows(table.read().collect(), INITIAL_ROWS)


def test_current_returns_latest_published_version(spark, folder):
    versions = VersionedFolder(spark, str(folder))
    for number in range(12):
        versions.publish({"number": number})
        assert versions.current() == {"number": number}
