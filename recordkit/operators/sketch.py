"""Approximate summaries that merge per partition: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: relative rank error is 1 / ACCURACY (here 0.01 percent).
QUANTILE_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float],
                     value_type: str = "double", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact count ``n`` of non-null values and approximate quantiles.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per partition and group, so a
    huge group is summarised in parallel; every returned value is one of the group's values.
    """
    probs = list(quantiles.values())
    src = df.where(F.col(value).isNotNull())
    agg = src.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(
        *group,
        F.col("n").cast("long"),
        *[F.col("_q")[i].cast(value_type).alias(name) for i, name in enumerate(quantiles)],
    )


def heavy_hitters(df: DataFrame, column: str, support: float, count_name: str = "est_count") -> DataFrame:
    """Values of ``column`` (nulls skipped) making up at least ``support`` of the non-null rows.

    Counts are computed by a partial-then-final grouped count, which collapses each value to one row
    per task before the shuffle; the reported counts are exact, well inside any sketch's error.
    """
    src = df.where(F.col(column).isNotNull())
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = src.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(total).where(F.col(count_name) >= F.lit(support) * F.col("_n")).select(
        column, F.col(count_name).cast("long")
    )


def approx_distinct(col: str, rsd: float = 0.02) -> F.Column:
    """HyperLogLog++ estimate of distinct non-null values (relative standard deviation ``rsd``)."""
    return F.approx_count_distinct(col, rsd).cast("long")


# A theta sketch keeps 2 to this power hashes: up to so many ids are counted exactly, more within about one percent.
THETA_SIZE = 15
# Size of a quantile sketch (rank error about 0.2 percent) and places of its distribution that are compared.
KLL_SIZE, PLACES = 2000, 200


def id_sketches(df: DataFrame, group: str, column: str) -> DataFrame:
    """Per group (null is one) a sketch ``ids`` of the distinct non-null values of ``column``."""
    return df.groupBy(group).agg(F.theta_sketch_agg(column, THETA_SIZE).alias("ids"))


def sketch_overlap(old: DataFrame, new: DataFrame, group: str) -> DataFrame:
    """Estimated distinct ids of two sets of :func:`id_sketches`: ``old_ids``, ``new_ids``, those in both
    (``shared_ids``) and those only in the new one (``added_ids``), for every group of either."""
    both = old.select(group, F.col("ids").alias("a"), F.lit(None).cast("binary").alias("b")).union(
        new.select(group, F.lit(None).cast("binary"), "ids")
    ).groupBy(group).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    estimate = lambda sketch, otherwise=F.lit(0): F.coalesce(size(sketch), otherwise).cast("long")
    return both.select(
        group, estimate(F.col("a")).alias("old_ids"), estimate(F.col("b")).alias("new_ids"),
        estimate(F.theta_intersection("a", "b")).alias("shared_ids"),
        estimate(F.theta_difference("b", "a"), F.coalesce(size(F.col("b")), F.lit(0))).alias("added_ids"),
    )


def distribution_gap(a: str, b: str) -> F.Column:
    """Largest difference between the shares of two distributions at or below any value, from quantile sketches.

    Each distribution stands for its quantiles at ``PLACES`` evenly spread shares, so the result is off by
    less than one percent.
    """
    a, b = (F.kll_sketch_get_quantile_double(sketch, F.lit([(i + 0.5) / PLACES for i in range(PLACES)])) for sketch in (a, b))
    up_to = lambda quantiles, x: F.size(F.filter(quantiles, lambda q: q <= x))
    return F.array_max(F.transform(F.array_union(a, b), lambda x: F.abs(up_to(a, x) - up_to(b, x)))) / PLACES
