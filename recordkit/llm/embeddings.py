"""Near-duplicate embeddings by shared signs of random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.components import connected_components
from recordkit.llm.storage import small_side, stored

# A pair at the threshold agrees in a table's key with at least the chance SHARED, so that all tables
# miss it with a chance of at most 3 in 100,000, however many other vectors are near.
TABLES, SHARED, MOST_BITS = 25, 0.34, 40
# Members of a bucket or component that are compared with each other in one piece of work.
BLOCK = 1024
# Buckets up to this size are compared many at a time.
SMALL = 16


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, seed: int = 5) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable)
    and ``kept``, one row per input row. Vectors that are null, empty, zero or hold null or non-finite
    numbers link with nothing, nor do vectors without a label or id. Vectors of different lengths are
    not compared. Rows that share an id count as one in components.

    Equal vectors are merged first. In each of several tables the rest are put in buckets by the signs
    of random projections, and all vectors of a bucket are compared, large buckets block by block. What
    is linked there makes the components. As linked vectors are always in one component, the links are
    then counted exactly within components, so the pairs of a dense group are never listed.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    good = rows.where(usable)
    classes = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    links = stored(_bucket_links(classes, threshold, seed).distinct())
    groups = connected_components(links)
    placed = stored(classes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    counts = _links_in_components(placed, threshold)
    counted = placed.join(counts, ["id", "label", "embedding"], "left").select(
        "label", "embedding", "component", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = good.join(counted, ["label", "embedding"]).select("vec_id", "n_links", "component")
    rest = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    return found.union(rest).select(
        "vec_id", "n_links", F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def _key_bits(threshold: float) -> int:
    """The most signs that two vectors at the threshold share with the chance ``SHARED``."""
    agree = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    if agree in (0, 1):
        return MOST_BITS * int(agree)
    return min(MOST_BITS, int(math.log(SHARED) / math.log(agree)))


def _bucket_links(classes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Pairs ``a``, ``b`` that tie together what is linked within each bucket."""
    bits = _key_bits(threshold)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].str.len()):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, TABLES * bits))
                signs = (_unit(same["embedding"]) @ planes[size] > 0).reshape(len(same), TABLES, bits)
                # Vectors of different lengths have different keys.
                keys = (np.int64(size) << bits) + signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"id": same["id"], "label": same["label"], "embedding": same["embedding"], "keys": list(keys)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            batch = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            starts = _run_starts(batch[work])
            # The last run may go on in the next batch.
            carried = batch.iloc[starts[-1] :]
            yield _ties(batch.iloc[: starts[-1]], starts[:-1], threshold)
        if carried is not None:
            yield _ties(carried, np.zeros(1, np.int64), threshold)

    label = classes.schema["label"].dataType.simpleString()
    keyed = stored(classes.select("id", "label", "embedding").mapInPandas(place, f"id long, label {label}, embedding array<double>, keys array<long>"))
    bucket = ["label", "table", "key"]
    sizes = keyed.select("label", F.posexplode("keys").alias("table", "key")).groupBy(*bucket).count()
    large = small_side(stored(sizes.where(F.col("count") > BLOCK).select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))))
    members = keyed.select("id", "label", "embedding", F.posexplode("keys").alias("table", "key")).join(large, bucket, "left")
    # A block of a large bucket meets every other block once, and its own members each time.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    meetings = F.transform(others, lambda other: F.least(own, other) * F.col("blocks").cast("long") + F.greatest(own, other))
    members = members.withColumn("meeting", F.explode(F.coalesce(meetings, F.array(F.lit(0).cast("long")))))
    work = [*bucket, "meeting"]
    return members.select("id", "embedding", *work).repartition(*work).sortWithinPartitions(*work).mapInPandas(compare, "a long, b long")


def _run_starts(keys: pd.DataFrame) -> np.ndarray:
    """Where rows differ from the row before."""
    return np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy() | (np.arange(len(keys)) == 0))


def _ties(rows: pd.DataFrame, starts: np.ndarray, threshold: float) -> pd.DataFrame:
    """Pairs of ids that connect what is linked within each run of rows."""
    ids, pairs = rows["id"].to_numpy(), [np.empty((0, 2), np.int64)]
    sizes = np.diff(starts, append=len(rows))
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        units = _unit(rows["embedding"].iloc[start : start + size])
        least = _smallest_linked(units @ units.T >= threshold)
        pairs.append(np.column_stack([ids[start + least], ids[start : start + size]]))
    few = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
    places, run = np.flatnonzero(few), np.repeat(np.arange(len(sizes)), sizes)[few]
    vectors, lengths = rows["embedding"].iloc[places], rows["embedding"].iloc[places].str.len().to_numpy()
    for length in np.unique(lengths):
        same = lengths == length
        units, own, at = _unit(vectors[same]), run[same], places[same]
        for step in range(1, min(SMALL, len(at))):
            first = np.flatnonzero(own[:-step] == own[step:])
            near = first[np.einsum("ij,ij->i", units[first], units[first + step]) >= threshold]
            pairs.append(np.column_stack([ids[at[near]], ids[at[near + step]]]))
    found = np.concatenate(pairs)
    found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], axis=1), axis=0)
    return pd.DataFrame(found, columns=["a", "b"])


def _smallest_linked(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix the first row that it reaches."""
    ends, others = np.nonzero(near)
    least = np.arange(len(near))
    while True:
        lower = least.copy()
        np.minimum.at(lower, ends, least[others])
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def _links_in_components(placed: DataFrame, threshold: float) -> DataFrame:
    """For every class of equal vectors the number of vectors outside it that it is linked with."""
    sizes = placed.groupBy("component").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = placed.join(sizes, "component").withColumn("blocks", blocks)
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each vector is counted in its own block's row of work and compared with in its own column.
    work = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["component", "id", "label", "embedding", "copies"]
    counted = work.select(*columns, F.col("own").alias("row"), F.col("other").alias("column"), F.lit(True).alias("counted"))
    compared = work.select(*columns, F.col("other").alias("row"), F.col("own").alias("column"), F.lit(False).alias("counted"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        ours, theirs = group[group["counted"]], group[~group["counted"]]
        linked = np.zeros(len(ours), np.int64)
        if len(ours) and len(theirs):
            near = _unit(ours["embedding"]) @ _unit(theirs["embedding"]).T >= threshold
            near &= ours["id"].to_numpy()[:, None] != theirs["id"].to_numpy()[None, :]
            linked = near @ theirs["copies"].to_numpy()
        return ours[["id", "label", "embedding"]].assign(linked=linked)

    label = placed.schema["label"].dataType.simpleString()
    parts = counted.union(compared).groupBy("component", "row", "column").applyInPandas(
        count, f"id long, label {label}, embedding array<double>, linked long"
    )
    return parts.groupBy("id", "label", "embedding").agg(F.sum("linked").alias("linked"))
