"""Shared fixtures for the Spark session and bank datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditforge.session import build_session
from tests.learnable_bank import generate_learnable_tables
from tests.odd_bank import generate_edge_case_tables
from tests.support import append_parquet_file, write_bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Skip _SUCCESS markers: Hadoop forks a process to set permissions on each new local file.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Some tests lose executors far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        # DST transitions in this time zone skipped midnight, which must not affect results.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_bank(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_bank(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank(tmp_path_factory.mktemp("odd-bank"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def rearranged_odd_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset in reverse order, split round-robin into three files per table."""
    folder = tmp_path_factory.mktemp("rearranged-bank")
    for layout, rows in generate_edge_case_tables().items():
        for file_index in range(3):
            append_parquet_file(folder, layout, rows[::-1][file_index::3])
    return str(folder)


@pytest.fixture(scope="session")
def learnable_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank(
        tmp_path_factory.mktemp("learnable-bank"), generate_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_bank(tmp_path_factory.mktemp("empty-bank"), {})
