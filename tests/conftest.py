"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = [
    "donation_records",
    "donation_csv_lines",
    "city_total_lines",
    "average_partials",
    "state_codes",
    "donation_accounts",
    "export_windows",
]


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def table_dirs() -> list[str]:
    """Table folders the comparisons run over: two scales and the odd-rows copy."""
    root = data_root()
    dirs = [root / "sf0.001", root / "sf0.01", root / "odd"]
    return [str(d) for d in dirs if (d / "donation_records.parquet").exists()]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("donorlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Sorts spill as they do on large inputs, so no test relies on rows staying in memory.
        .config("spark.shuffle.spill.numElementsForceSpillThreshold", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="donorlens-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> Path:
    """A fresh folder for outputs of one test."""
    return tmp_path
