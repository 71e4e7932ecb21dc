"""Release files: one headed CSV per release of a monthly series (for example ``DATE,CPI``)."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordkit.operators.clean import normalize_headers


def release_catalog(spark: SparkSession, files: Mapping[date, str]) -> DataFrame:
    """The release catalog ``release_date, file_name, published_at`` from a date-to-path mapping."""
    rows = [(d, path.rstrip("/").split("/")[-1]) for d, path in sorted(files.items())]
    return spark.createDataFrame(rows, "release_date date, file_name string").withColumn(
        "published_at", F.col("release_date").cast("timestamp_ntz")
    )


def release_lines(spark: SparkSession, files: Mapping[date, str], series_code: str,
                  key: str = "date", value: str = "cpi") -> DataFrame:
    """All release files read at once as lines ``series_code, release_date, period, value_text``.

    Every file is read as text (the header is normalized: byte-order mark and outer spaces dropped,
    lower case), and each line is tagged with its release through its file name; the catalog has one
    row per file, so it is broadcast. Values keep their raw text; normalization happens downstream.
    """
    paths = [p for _, p in sorted(files.items())]
    raw = spark.read.options(header="true", quote='"', escape='"').schema(
        T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
    ).csv(paths)
    raw = normalize_headers(raw)
    tagged = raw.withColumn("_rk_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    catalog = release_catalog(spark, files).select("release_date", F.col("file_name").alias("_rk_name"))
    return tagged.join(F.broadcast(catalog), "_rk_name").select(
        F.lit(series_code).alias("series_code"), "release_date",
        F.col(key).alias("period"), F.col(value).alias("value_text"),
    )
