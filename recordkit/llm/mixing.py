"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import small_side, stored

# A document's place on its source's budget line has twice this many bits: coarse bucket, then fine.
BITS = 10


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Split the sum of all source sizes by weight; no source gets over ``max_repeats`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``. What a capped source cannot take is
    shared by the others by weight. Sources are put in order of the ratio of cap to weight; those below
    the common level that would use up the rest are capped, the others get weight times level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    ordered = sizes.withColumn("place", F.row_number().over(by_name) - 1).select(
        "*",
        F.lit([float(w) for w in weights])[F.col("place") % len(weights)].alias("weight"),
        (max_repeats * F.col("source_size")).cast("double").alias("cap"),
    )
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levelled = ordered.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("weight") * F.col("level"))
    common = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "place", "level"))).over(Window.partitionBy())
    return levelled.select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * common["level"])).alias("target"),
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """Say how often each document is taken so that every source comes near its target size.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code point order, null last, get the
    ``weights`` in turn, repeating. Returns all input columns with ``size`` (words), ``source_size``,
    ``target`` (of the source) and ``times`` (0 to ``max_repeats``); columns of these names in the
    input are replaced. Equal rows are taken equally often; documents without words follow their place
    on the budget line, and a source without any has target 0. An empty table gives an empty result.

    Every document has a hashed place. Words are summed by source and coarse bucket of the place; the
    bucket in which a source's budget ends, and only that one, is summed again by fine bucket. All
    documents before the threshold found are taken once more than the rest, so a smaller budget always
    takes a subset of a larger one, and a source misses its target by half a fine bucket at most.
    """
    added = ["size", "source_size", "target", "times"]
    docs = docs.drop(*added)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - 2 * BITS)
    sized = docs.select("source", word_count(F.col("text")).alias("size"), place.alias("place"))

    coarse = stored(sized.groupBy("source", F.shiftright("place", BITS).alias("bucket")).agg(F.sum("size").alias("size")))
    targets = source_targets(coarse.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = small_side(stored(
        targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    ))

    end = _threshold(_with(coarse, budgets, ["rest"]), F.col("before") + F.col("size") <= F.col("rest"))
    end = small_side(stored(end.withColumnRenamed("cut", "coarse_cut")))
    boundary = _with(_with(sized, end, ["coarse_cut"]).where(F.shiftright("place", BITS) == F.col("coarse_cut")), budgets, ["rest"])
    spent = _with(coarse, end, ["coarse_cut"]).where("bucket < coarse_cut").groupBy("source").agg(F.sum("size").alias("spent"))
    fine = boundary.groupBy("source", "rest", F.col("place").bitwiseAND((1 << BITS) - 1).alias("bucket")).agg(F.sum("size").alias("size"))
    fine = _with(fine, spent, ["spent"], "left").withColumn("rest", F.col("rest") - F.coalesce("spent", F.lit(0)))
    fine_end = _threshold(fine, F.col("before") + F.col("size") / 2 <= F.col("rest"))

    cuts = _with(_with(budgets, end, ["coarse_cut"]), fine_end, ["cut"], "left").select(
        "source", "source_size", "target", "whole",
        (F.shiftleft("coarse_cut", BITS) + F.coalesce("cut", F.lit(0))).alias("cut"),
    )
    mixed = _with(docs.withColumns({"size": word_count(F.col("text")), "_place": place}), small_side(stored(cuts)), ["source_size", "target", "whole", "cut"])
    times = F.least(F.lit(max_repeats), F.col("whole") + (F.col("_place") < F.col("cut")).cast("int"))
    return mixed.withColumn("times", times).drop("_place", "whole", "cut")


def _threshold(buckets: DataFrame, fits: Column) -> DataFrame:
    """Per source the first bucket that no longer ``fits``, given the sum ``before`` it."""
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    summed = buckets.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    first = F.min(F.when(~fits, F.col("bucket")))
    return summed.groupBy("source").agg(F.coalesce(first, F.max("bucket") + 1).alias("cut"))


def _with(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Add columns of a per-source table; a null source matches the null source."""
    other = right.select(F.col("source").alias("_source"), *columns)
    return left.join(other, left["source"].eqNullSafe(other["_source"]), how).drop("_source")
