"""Cleaning: typed coercion, text trimming, category normalization, dense row ids and lineage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordkit.functions import (
    SCIENTIFIC_NUMBER,
    lenient_number,
    lenient_timestamp,
    normalize_sex,
    strip_ws,
    timestamp_ntz_literal,
)

# Columns of the complaint export, in table order; the first fourteen are required on ingest.
COMPLAINT_REQUIRED = [
    "full_complaint_id",
    "complaint_year_number",
    "month_number",
    "record_create_date",
    "complaint_precinct_code",
    "patrol_borough_name",
    "county",
    "law_code_category_description",
    "offense_description",
    "pd_code_description",
    "bias_motive_description",
    "offense_category",
    "arrest_date",
    "arrest_id",
]

# Rows of a file that share one offset when rows are numbered.
STRETCH_ROWS = 1 << 20

# How each coerced complaint column is typed; every other column passes through unchanged.
COMPLAINT_TYPES = {
    "complaint_year_number": "number",
    "month_number": "number",
    "complaint_precinct_code": "number",
    "record_create_date": "timestamp",
}


def coerce_columns(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Coerce text columns in one projection: 'number' -> DOUBLE, 'timestamp' -> TIMESTAMP_NTZ.

    Bad values become null; rows and all other columns are kept.
    """
    exprs = {}
    for name, kind in spec.items():
        if kind == "number":
            exprs[name] = lenient_number(F.col(f"`{name}`"), SCIENTIFIC_NUMBER)
        elif kind == "timestamp":
            exprs[name] = lenient_timestamp(F.col(f"`{name}`"))
        else:
            raise ValueError(f"unknown coercion {kind!r} for column {name!r}")
    return df.withColumns(exprs)


def clean_complaints(df: DataFrame) -> DataFrame:
    """Complaint rows with year, month, precinct as DOUBLE and the create date as a timestamp."""
    return coerce_columns(df, COMPLAINT_TYPES)


def complaint_year(df: DataFrame) -> F.Column:
    """The coerced complaint year of a raw complaint row."""
    return lenient_number(F.col("complaint_year_number"), SCIENTIFIC_NUMBER)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from every text column in one projection."""
    return df.select(
        *[
            strip_ws(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def normalize_category(df: DataFrame, column: str, synonyms: Mapping[str, str] | None = None) -> DataFrame:
    """Normalize a category column (trim, lower, synonym map, title case); absent columns are ignored."""
    if column not in df.columns:
        return df
    return df.withColumn(column, normalize_sex(F.col(f"`{column}`"), dict(synonyms) if synonyms is not None else None))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names without a byte-order mark or outer spaces, lower-cased; colliding names fail."""
    names = [c.lstrip("﻿").strip().lower() for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalization: {', '.join(dupes)}")
    return df.toDF(*names)


def ordinal_row_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add a dense 0-based id in source order: files by path, then row position within each file.

    ``df`` must be a direct file read. Rows are numbered where they are read and never moved to one
    task: Parquet exposes each row's position in its file (``_metadata.row_index``); other file
    sources (CSV, JSON) are numbered by their read order within each file block
    (``_metadata.file_block_start``), since a block is read by one task from start to end. One small
    aggregate counts rows per stretch of a file, a running sum over that table gives each stretch's
    offset, and the offsets are joined back on file and stretch, so a large file is never gathered in
    one task. Ids do not depend on partitioning and repeat exactly on every rerun over the same files.
    """
    base = df.drop(id_col) if id_col in df.columns else df
    meta = df.select("_metadata.*").columns
    if "row_index" in meta:
        src = base.select(
            "*", F.col("_metadata.file_path").alias("_rk_file"), F.lit(0).cast("long").alias("_rk_block"),
            F.col("_metadata.row_index").alias("_rk_row"),
        )
    else:
        src = base.select(
            "*", F.col("_metadata.file_path").alias("_rk_file"), F.col("_metadata.file_block_start").alias("_rk_block"),
            F.monotonically_increasing_id().alias("_rk_mid"),
        )
        # Within a task a block's rows are contiguous and in file order, so their position in the
        # block is the distance from the block's first read id.
        first = src.groupBy("_rk_file", "_rk_block").agg(F.min("_rk_mid").alias("_rk_first"))
        src = src.join(first, ["_rk_file", "_rk_block"]).withColumn("_rk_row", F.col("_rk_mid") - F.col("_rk_first"))
    stretch = ["_rk_file", "_rk_block", "_rk_stretch"]
    src = src.withColumn("_rk_stretch", F.floor(F.col("_rk_row") / STRETCH_ROWS))
    counts = src.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per stretch of a million rows: a global running sum here is cheap.
    before = Window.orderBy(*stretch).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *stretch, (F.coalesce(F.sum("_rk_n").over(before), F.lit(0)) - F.col("_rk_stretch") * STRETCH_ROWS).alias("_rk_offset")
    )
    return src.join(offsets, stretch).select(
        *[F.col(f"`{c}`") for c in base.columns], (F.col("_rk_offset") + F.col("_rk_row")).alias(id_col)
    )


def stamp_lineage(df: DataFrame, source_vintage: str, loaded_at: datetime) -> DataFrame:
    """Add the release label and one load time shared by the whole batch."""
    return df.withColumns(
        {
            "source_vintage": F.lit(source_vintage).cast("string"),
            "loaded_at": timestamp_ntz_literal(loaded_at),
        }
    )
