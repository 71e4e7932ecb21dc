"""Stored tables are taken up by a later run in another process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordkit.operators.query import filter_equal_text
from recordkit.sources import TableStore, read_csv

LATER_RUN = """
import sys
from pyspark.sql import SparkSession
from recordkit.sources import TableStore
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
store = TableStore(spark, sys.argv[1])
store.append("numbers", spark.range(10, 12))
store.replace("words", store.read("words").limit(1))
print("ROWS", store.read("numbers").count(), store.read("words").count())
"""


def test_later_process_goes_on_with_the_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_if_absent("numbers", "id BIGINT")
    store.append("numbers", spark.range(3))
    for n in (5, 4):
        store.replace("words", spark.range(n).select(F.col("id").cast("string").alias("word")))
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    out = subprocess.run([sys.executable, "-c", LATER_RUN, store.root], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=120)
    assert "ROWS 5 1" in out.stdout, out.stderr[-2000:]
    again = TableStore(spark, store.root)
    assert again.database == store.database
    assert (again.read("numbers").count(), again.read("words").count()) == (5, 1)


def test_oversized_integer_filter_matches_nothing(spark):
    years = spark.createDataFrame([(2021,), (None,)], "year int")
    assert filter_equal_text(years, {"year": "99999999999999999999"}).count() == 0
    assert filter_equal_text(years, {"year": "2021"}).count() == 1


def test_csv_keeps_numbers_and_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Code,Rate,Name\n044,1.5,x\n0012,NA,NA\n7,,y\n")
    typed = read_csv(spark, str(tmp_path / "a.csv"))
    assert dict(typed.dtypes) == {"Code": "int", "Rate": "double", "Name": "string"}
    assert [tuple(r) for r in typed.collect()] == [(44, 1.5, "x"), (12, None, None), (7, None, "y")]
    text = read_csv(spark, str(tmp_path / "a.csv"), infer=False)
    assert [r.Code for r in text.collect()] == ["044", "0012", "7"]
