"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    """The small copy with nulls, repeated rows and repeated keys (next to the scale folders)."""
    path = Path(data_root) / "odd"
    if not path.exists():
        pytest.skip("no odd-rows folder next to the scale folders")
    return str(path)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("recordkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
