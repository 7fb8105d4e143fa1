"""Shared fixtures: one local Spark session and small tables built by a test."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from comparisons import data_dir, write_tables
from tallyframe.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tallyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture
def tmp_tables(spark, tmp_path):
    """A folder of tables built by the test; tables it does not name are empty."""

    def build(tables: dict) -> str:
        folder = str(tmp_path / "tables")
        full = {name: [] for name in SCHEMAS}
        full.update(tables)
        return write_tables(spark, folder, full)

    return build
