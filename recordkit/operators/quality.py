"""Data-quality checks reported as rows of (check_name, violations, passed)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _result(name: str, violations: F.Column) -> F.Column:
    v = violations.cast("long")
    return F.struct(F.lit(name).alias("check_name"), v.alias("violations"), (v == 0).alias("passed"))


def run_checks(
    df: DataFrame,
    required_columns: Sequence[str] = (),
    timestamp_columns: Sequence[str] = (),
    ranges: Mapping[str, tuple[str, float, float]] | None = None,
    reconcile: tuple[str, Sequence[str]] | None = None,
    check_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate all checks with one aggregate over ``df``.

    * ``has_rows``: 1 violation when the table is empty.
    * per required column, ``check_names[col]`` (default ``has_<col>``): 1 when absent.
    * per timestamp column, ``<col>_is_timestamp``: 1 when the column is not a timestamp type.
    * ``ranges``: ``{check: (column, lo, hi)}``, rows whose non-null value lies outside ``[lo, hi]``.
    * ``reconcile``: ``(check, columns)``, rows with a null in any of ``columns``: exactly the rows a
      grouped count of non-null ids over non-null keys leaves out of the total.
    """
    names = dict(check_names or {})
    static = []
    for c in required_columns:
        static.append(_result(names.get(c, f"has_{c}"), F.lit(0 if c in df.columns else 1)))
    for c in timestamp_columns:
        is_ts = c in df.columns and isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType))
        static.append(_result(names.get(c, f"{c}_is_timestamp"), F.lit(0 if is_ts else 1)))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    dynamic = [_result("has_rows", F.when(F.col("_rows") == 0, 1).otherwise(0))]
    for i, (check, (col, lo, hi)) in enumerate((ranges or {}).items()):
        v = F.col(f"`{col}`")
        aggs.append(F.count_if(v.isNotNull() & ~v.between(lo, hi)).alias(f"_r{i}"))
        dynamic.append(_result(check, F.col(f"_r{i}")))
    if reconcile is not None:
        check, cols = reconcile
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(f"`{c}`").isNull()
        aggs.append(F.count_if(any_null).alias("_rec"))
        dynamic.append(_result(check, F.col("_rec")))
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*dynamic, *static)))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of (check_name, violations, passed) for a key: duplicated key values and null keys.

    ``duplicate_keys`` counts key values on more than one row; ``null_keys`` counts rows with a
    null in any key column. The grouped count is partial-then-final, so a hot key is pre-counted
    on every task before the shuffle.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(f"`{k}`").isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
    row = per_key.agg(
        F.count_if((F.col("_n") > 1) & (F.col("_null") == 0)).alias("_dup"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).alias("_nulls"),
    )
    return row.select(F.inline(F.array(_result("duplicate_keys", F.col("_dup")), _result("null_keys", F.col("_nulls")))))
