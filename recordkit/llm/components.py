"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id it can reach.

    ``links`` has two integer columns ``a`` and ``b``; order, repeats and self-links do not matter.
    Returns ``id`` and ``component``, one row per id that has a link to another id, except that the
    smallest id of a component, which stands for it, has no row of its own.

    Alternating star contraction: each step ties every neighbour of an id to the smallest id of that
    neighbourhood, so long chains shrink in a logarithmic number of steps and hubs only ever meet a
    minimum, which is combined before the shuffle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        links = stored(links)
        if _are_stars(links):
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        links = _to_lower_neighbours(_to_higher_neighbours(links))


def _are_stars(links: DataFrame) -> bool:
    """Whether every id is tied either to one lower id or only to higher ones."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("low").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")),
    )).alias("end")).select("end.*")
    counts = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return counts.where("below > 1 or (below = 1 and above = 1)").isEmpty()


def _to_higher_neighbours(links: DataFrame) -> DataFrame:
    """Tie the neighbours above each id to the smallest id among it and all its neighbours."""
    both = links.select(F.col("high").alias("id"), F.col("low").alias("other")).union(links.select("low", "high"))
    smallest = both.groupBy("id").agg(F.min("other").alias("least"))
    tied = both.join(smallest, "id").where("other > id")
    return tied.select(F.col("other").alias("high"), F.least("id", "least").alias("low")).distinct()


def _to_lower_neighbours(links: DataFrame) -> DataFrame:
    """Tie each id and the neighbours below it to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    tied = links.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.union(smallest.select("high", "least")).distinct()
