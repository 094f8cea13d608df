"""Shared fixtures: a Spark session, the sample tables, and a DuckDB connection to those tables."""

import os
from pathlib import Path

import pytest

from lakemart.session import build_session
from lakemart.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_copy
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Skip checksum files, which halves the cost of writing small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_dir(tmp_path_factory) -> str:
    """Return the TEST_TABLES directory if set, otherwise a copy of sf0.01 with edge cases."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    if override_dir := os.environ.get("TEST_TABLES"):
        return str(samples_dir / override_dir)
    return str(
        write_edge_case_copy(samples_dir / "sf0.01", tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="session")
def duck(tables_dir):
    return connect_duckdb(tables_dir)


@pytest.fixture
def as_if_many_members(monkeypatch) -> None:
    """Force pre-join filtering by split key ranges, even for small tables."""
    monkeypatch.setattr("lakemart.plans.narrowing.FEW_MEMBERS", 0)
    monkeypatch.setattr("lakemart.plans.narrowing.FEW_MEMBERS_PER_ROW", 0)
    monkeypatch.setattr("lakemart.operators.rows.FEW_FILES", 0)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
