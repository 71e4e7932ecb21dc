"""Filters, pages, lookups and ordered positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Request parameters that are never treated as column filters.
RESERVED_PARAMS = frozenset({"limit", "offset", "format"})

_INTEGER_BITS = {T.ByteType: 8, T.ShortType: 16, T.IntegerType: 32, T.LongType: 64}


def _text_predicate(df: DataFrame, name: str, text: str) -> Column:
    """Rows whose value, rendered as text, equals ``text`` exactly.

    The literal is parsed to the column's type so the comparison stays a plain typed equality that
    Parquet can push down; a literal that would not print back as the same text matches nothing
    ('2021' matches 2021 in an integer column, '02021' and '2021.0' do not).
    """
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return col == F.lit(text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        try:
            value = int(text)
        except ValueError:
            return F.lit(False)
        fits = -(1 << (_INTEGER_BITS[type(dtype)] - 1)) <= value < 1 << (_INTEGER_BITS[type(dtype)] - 1)
        return col == F.lit(value).cast(dtype) if fits and str(value) == text else F.lit(False)
    if isinstance(dtype, T.BooleanType):
        return col == F.lit(text == "True") if text in ("True", "False") else F.lit(False)
    # Other types: compare Spark's own text rendering (not pushed down).
    return col.cast("string") == F.lit(text)


def filter_equal_text(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """AND of exact text equalities on named columns; unknown names and page parameters are ignored.

    Names match case-sensitively. Null never matches.
    """
    preds = [
        _text_predicate(df, name, str(value))
        for name, value in filters.items()
        if name not in RESERVED_PARAMS and name in df.columns
    ]
    return df.where(reduce(lambda a, b: a & b, preds)) if preds else df


def check_page_args(offset: object = 0, limit: object = None) -> tuple[int, int | None]:
    """Validate paging arguments: integers, not negative; ``limit=None`` means no limit."""
    def as_int(v: object, what: str) -> int:
        if isinstance(v, bool) or not isinstance(v, (int, str)):
            raise ValueError(f"{what} must be an integer")
        try:
            n = int(v)
        except ValueError as exc:
            raise ValueError(f"{what} must be an integer") from exc
        if n < 0:
            raise ValueError(f"{what} must not be negative")
        return n

    return as_int(offset, "offset"), (None if limit is None else as_int(limit, "limit"))


def with_positions(df: DataFrame, order: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """Add the 0-based place of every row in ``order``, without moving rows to one task.

    The frame is range-sorted across partitions; each row gets its index within its sorted
    partition (``monotonically_increasing_id`` keeps it in the low 33 bits), and a per-partition row
    count (one row per partition) turns those into global positions. The sorted, numbered rows are
    checkpointed to the session's checkpoint folder once, so the count and the numbering read the
    same rows (ties included) and the sort is not repeated. Positions are rerun-stable when the
    order keys are unique.
    """
    cols = list(df.columns)
    sorted_df = df.orderBy(*order).withColumn("_rk_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    sorted_df = sorted_df.withColumns(
        {"_rk_part": F.shiftright("_rk_mid", 33), "_rk_idx": F.col("_rk_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    counts = sorted_df.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per partition: the running sum over this tiny table is bounded by the partition count.
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rk_part", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"))
    return sorted_df.join(F.broadcast(offsets), "_rk_part").select(
        (F.col("_rk_off") + F.col("_rk_idx")).alias(position_col), *[F.col(f"`{c}`") for c in cols]
    )


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int, position_col: str = "position") -> DataFrame:
    """The first ``limit`` rows in ``order`` with their 0-based position.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps at most ``limit`` rows, so the
    final numbering runs over at most ``limit`` rows.
    """
    cols = list(df.columns)
    head = df.orderBy(*order).limit(limit)
    return head.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias(position_col),
        *[F.col(f"`{c}`") for c in cols],
    )


def paginate(df: DataFrame, order: Sequence[Column | str], offset: object = 0, limit: object = None,
             position_col: str = "position", deep: bool = False) -> DataFrame:
    """Rows ``[offset, offset + limit)`` in ``order``, with their 0-based place on the page.

    Negative or non-integer arguments raise ``ValueError``; ``limit=0`` or an offset past the end
    gives no rows. A bounded page is a top-k, which keeps ``offset + limit`` rows per task. A page without
    limit, or one that the caller calls ``deep``, ranks all rows in parallel with :func:`with_positions`,
    which sorts and stores them when called.
    """
    off, lim = check_page_args(offset, limit)
    if lim is not None and not deep:
        page = top_rows(df, order, off + lim, "_rk_pos").where(F.col("_rk_pos") >= off)
    else:
        page = with_positions(df, order, "_rk_pos").where(F.col("_rk_pos") >= off)
        if lim is not None:
            page = page.where(F.col("_rk_pos") < off + lim)
    return page.withColumn(position_col, F.col("_rk_pos") - off).drop("_rk_pos")


def lookup_by_id(df: DataFrame, record_id: int, id_col: str = "id") -> DataFrame:
    """The record with the given id as a one-row frame; no match gives an empty frame."""
    return df.where(F.col(id_col) == F.lit(int(record_id)))


def head_tail(df: DataFrame, order: Sequence[Column | str], n: int, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ``order``, returned in ascending order either way.

    Both are top-k plans: each task keeps at most ``n`` rows.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if not last:
        return df.orderBy(*cols).limit(n)
    return df.orderBy(*[c.desc() for c in cols]).limit(n).orderBy(*cols)
