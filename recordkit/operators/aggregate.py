"""Grouped counts, ranked top-k and one-record statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task groups at a time when whole rows are compared.
GROUPED_ROWS = 250_000
# Up to this many parts a shuffle is written straight to files; above it, tasks first gather their rows in memory.
DIRECT_PARTS = 200


def ranked_counts(df: DataFrame, column: str, k: int, count_name: str = "row_count",
                  drop_null: bool = True) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their row counts and 1-based rank.

    Ties break by value ascending (nulls last). The grouped count is a partial-then-final
    aggregate; the ranking then runs on the top ``k`` rows only (a top-k plan).
    """
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, count_name)


def counts_with_distinct(df: DataFrame, group: Sequence[str], id_col: str, count_name: str = "row_count",
                         distinct_name: str = "distinct_ids") -> DataFrame:
    """Per group: all rows and the exact number of distinct non-null ``id_col`` values.

    Two grouped counts instead of ``count(*)`` next to ``count(DISTINCT id)`` (which Spark plans by
    expanding every row twice): first per (group, id), which collapses repeats map-side and spreads
    a dominant group over many tasks by id; then per group over the already reduced rows.
    """
    per_id = df.groupBy(*group, id_col).agg(F.count(F.lit(1)).alias("_rk_n"))
    return per_id.groupBy(*group).agg(
        F.sum("_rk_n").cast("long").alias(count_name), F.count(id_col).alias(distinct_name)
    )


def grouping_parts(rows: int, part_rows: int = GROUPED_ROWS) -> int:
    """Parts for ``rows`` rows: ``part_rows`` rows in each, four times as many once that takes over 200 parts."""
    return max(1, min(-(-rows // part_rows), DIRECT_PARTS), -(-rows // (4 * part_rows)))


def count_copies(df: DataFrame, count_name: str = "copies", part_rows: int = GROUPED_ROWS) -> DataFrame:
    """One row per distinct row (null equals null) with the number of rows equal to it.

    Most rows differ, so grouping them where they are read would hold a whole input split in memory
    and save little. Rows are first dealt by their values into parts whose number follows the row
    count (read from the file footers of a Parquet table), then grouped within each part: a task's
    memory stays the same as the table grows. All copies of a row meet in one part, as one entry.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    dealt = df.repartition(grouping_parts(df.count(), part_rows), *columns)
    return dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` with their 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before the shuffle, so a
    large group is cut to ``k`` rows per task before it is moved.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def count_and_mean(df: DataFrame, value: str) -> DataFrame:
    """Row count and unrounded mean of non-null ``value``: 0 and null on an empty table."""
    return df.agg(F.count(F.lit(1)).alias("total_users"), F.avg(value).cast("double").alias("average_age"))


def user_stats(users: DataFrame, k: int = 3) -> DataFrame:
    """One record: total users, average age and the ``k`` most common countries with counts.

    Countries compare as stored, null is a group; order is count descending, then country ascending
    with null last. On an empty table: 0, null and an empty list.
    """
    totals = count_and_mean(users, "age")
    counts = users.groupBy("country").agg(F.count(F.lit(1)).alias("user_count"))
    top = counts.orderBy(F.col("user_count").desc(), F.col("country").asc_nulls_last()).limit(k)
    # At most k rows reach this fold; sort keys reproduce the ranking inside the array.
    folded = top.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("user_count")).alias("k1"),
                    F.col("country").isNull().alias("k2"),
                    F.col("country").alias("k3"),
                    F.struct(F.col("country"), F.col("user_count").cast("long").alias("user_count")).alias("v"),
                )
            )
        ).alias("_sorted")
    ).select(F.transform("_sorted", lambda x: x["v"]).alias("top_countries"))
    return totals.crossJoin(folded).select(
        F.col("total_users").cast("long"), "average_age", "top_countries"
    )
