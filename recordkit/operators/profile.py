"""Table profiling: shape, per-column counts, missing shares, ranges, duplicates and type inference.

Every profile reads the table once: all per-column measures go into a single aggregate whose one
row is then unpivoted, instead of one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordkit.functions import INTEGER_LITERAL, strip_ws

# Decimal number with optional sign, point and exponent, as a text reader infers DOUBLE.
_INFERRED_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Text that a headed text read treats as missing, besides null and blank.
MISSING_TOKENS = ("NA",)


def _q(name: str) -> F.Column:
    return F.col(f"`{name}`")


def profile_shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Row and column counts as one row (``stage`` tags the row when given)."""
    cols = [F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")]
    out = df.agg(*cols)
    return out.select(F.lit(stage).alias("stage"), "*") if stage is not None else out


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type name and non-null count (one pass)."""
    names = df.columns
    counts = df.agg(*[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(names)])
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("long").alias("non_null"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*entries)))


def profile_columns(df: DataFrame, stage: str | None = None) -> DataFrame:
    out = non_null_counts(df)
    return out.select(F.lit(stage).alias("stage"), "*") if stage is not None else out


def missing_share(df: DataFrame, top: int = 25) -> DataFrame:
    """Percent of null values per column, rounded half-to-even to 2 decimals, highest first.

    Ranked on the unrounded share, ties by column name; only ranks 1..``top`` are kept. On an empty
    table every share is null.
    """
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(names)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.try_divide(F.col("_n") - F.col(f"c{i}"), F.col("_n").cast("double")).alias("share"),
        )
        for i, c in enumerate(names)
    ]
    per_col = agg.select(F.inline(F.array(*entries)))
    # The per-column table has one row per column, so its ranking window is small by construction.
    ranked = per_col.select(
        F.row_number().over(Window.orderBy(F.desc_nulls_last("share"), "column_name")).cast("int").alias("rank"),
        "column_name",
        F.bround(F.col("share") * 100, 2).alias("missing_pct"),
    )
    return ranked.where(F.col("rank") <= top)


def min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each named column, skipping nulls and NaN, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.nanvl(_q(c), F.lit(None)) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else _q(c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def distinct_surplus(df: DataFrame, key: str, distinct_name: str = "distinct_ids") -> DataFrame:
    """Exact distinct non-null keys, row count and their difference (null keys count as surplus).

    A grouped count per key (partial, so repeats collapse before the shuffle) followed by a global
    count of the keys; a frequent key never lands whole on one task. On an empty table all three are 0.
    """
    per_key = df.groupBy(_q(key).alias("_rk_key")).agg(F.count(F.lit(1)).alias("_rk_n"))
    totals = per_key.agg(F.count("_rk_key").alias(distinct_name), F.coalesce(F.sum("_rk_n"), F.lit(0)).alias("row_count"))
    return totals.select(
        F.col(distinct_name).cast("long"),
        F.col("row_count").cast("long"),
        (F.col("row_count") - F.col(distinct_name)).cast("long").alias("surplus"),
    )


def infer_text_types(df: DataFrame) -> DataFrame:
    """Infer BIGINT, DOUBLE or STRING per column as a headed text read with inference would.

    Values are taken as text; null, blank and 'NA' are missing. BIGINT when every present value is an
    integer fitting 64 bits, else DOUBLE when every one is a decimal number, else STRING; a column
    with nothing present is STRING. One pass computes all columns.
    """
    names = df.columns
    aggs = []
    for i, c in enumerate(names):
        text = strip_ws(_q(c).cast("string"))
        present = text.isNotNull() & (text != "") & ~text.isin(*MISSING_TOKENS)
        is_long = text.rlike(INTEGER_LITERAL) & text.try_cast("long").isNotNull()
        is_double = text.rlike(_INFERRED_DOUBLE)
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~is_long).alias(f"nl{i}"),
            F.count_if(present & ~is_double).alias(f"nd{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(c).alias("column_name"),
            F.when(F.col(f"n{i}") == 0, "STRING")
            .when(F.col(f"nl{i}") == 0, "BIGINT")
            .when(F.col(f"nd{i}") == 0, "DOUBLE")
            .otherwise("STRING")
            .alias("inferred_type"),
            F.col(f"n{i}").cast("long").alias("non_missing"),
        )
        for i, c in enumerate(names)
    ]
    return row.select(F.inline(F.array(*entries)))
