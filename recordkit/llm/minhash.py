"""Near-duplicate documents by b-bit MinHash.

Groups of minima of many hash functions over a document's word shingles (bands) propose candidates.
For the estimate, the shingles are dealt into bins by hash and two bits are retained of each bin's
minimum, packed into a few integers: counting equal bit pairs, corrected for chance agreement, gives
the similarity. Pairs that pass the estimate are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordkit.llm.components import connected_components
from recordkit.llm.shingles import mix, shingle_set, words_of
from recordkit.llm.storage import small_side, stored

# 38 bands of 5 minima: a pair of similarity 0.75 shares no band with a chance of 3 in 100,000.
BANDS, ROWS = 38, 5
MINIMA = BANDS * ROWS
BINS = 1024
# The estimate's standard error is below 0.018; pairs are dropped only four of them below the threshold.
SLACK = 0.07
# In smaller shingle sets one bin shared by chance moves the estimate further; their pairs go to the exact check.
FEWEST = 64
# Documents of a bucket that all others in it are compared with first.
HUBS = 3

_random = np.random.default_rng(11)
_FACTORS = (_random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1))
_OFFSETS = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_BAND_OFFSETS = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a non-empty shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(short), 2048):
        np.minimum(least, (short[first : first + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal minima in different bands."""
    return mix((least.astype(np.uint64).reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_OFFSETS).view(np.int64)


def pack_minima(shingles: np.ndarray) -> np.ndarray:
    """Two bits for each bin, 32 bins to an integer: 0 for an empty bin, else 1 to 3 from its minimum.

    ``shingles`` are sorted hashes, so a bin's minimum is its first one.
    """
    bins = (shingles >> np.uint64(54)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    bits = np.zeros(BINS, np.uint64)
    bits[bins[first]] = np.uint64(1) + mix(shingles[first]) % np.uint64(3)
    return (bits.reshape(-1, 32) << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: unequal minima agree by chance one time in three."""

    def set_pairs(bits: Column) -> Column:
        return bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))

    def counts(x: Column, y: Column) -> Column:
        """Bins filled in either text, in both, and differing, 20 bits apart in one integer."""
        either, both = set_pairs(x.bitwiseOR(y)), set_pairs(x).bitwiseAND(set_pairs(y))
        return sum(F.bit_count(bits) * F.lit(1 << (20 * i)) for i, bits in enumerate((either, both, set_pairs(x.bitwiseXOR(y)))))

    total = F.reduce(F.zip_with(a, b, counts), F.lit(0).cast("long"), lambda done, more: done + more)
    return F.transform(
        F.array(total),
        lambda n: (3 * (_field(n, 0) - _field(n, 2)) - _field(n, 1)) / (2 * _field(n, 0)),
    )[0]


def _field(packed: Column, place: int) -> Column:
    return F.shiftright(packed, 20 * place).bitwiseAND(F.lit((1 << 20) - 1))


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, shingle count, digest of the word sequence, packed signature and band keys per row."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                shingles = shingle_set(words, width)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                least = minima(shingles)
                digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
                rows.append((len(shingles), digest, pack_minima(shingles), band_keys(least)))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "bands"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        sign, "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>"
    )


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: float, width: int = 5) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have at least the given similarity."""
    share = round(threshold * 10_000)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A hub's text comes with each of its pairs.
        shingles_of = lru_cache(maxsize=256)(lambda text: shingle_set(words_of(text), width))
        for batch in batches:
            near = []
            for first, second in zip(batch["text_a"], batch["text_b"]):
                x, y = shingles_of(first), shingles_of(second)
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(both > 0 and 10_000 * both >= share * (len(x) + len(y) - both))
            yield batch.loc[near, ["a", "b"]]

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").mapInPandas(check, "a long, b long")


def near_duplicates(docs: DataFrame, threshold: float = 0.75, width: int = 5) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents are linked when
    their sets of ``width``-word shingles overlap by at least ``threshold`` of their union. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``, one row per
    input row.

    Texts without words have no shingles and link with nothing. Rows that share an id count as one
    document. A row without an id links with nothing: its component is null and it is kept. An empty
    table gives an empty result.

    Repeated rows and equal texts are merged first. Within a band's bucket every document is compared with a few hubs,
    which ties large groups of copies together in one pass. Only documents that remain apart from the
    group of the bucket's first hub are then compared with the rest of the bucket, by signature and
    inside the join, so the pairs within a group are never listed.
    """
    rows = stored(signatures(docs, width))
    classes = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id")))
    first_rows = rows.join(classes.withColumnRenamed("id", "doc_id"), ["digest", "doc_id"], "left_semi").dropDuplicates(["digest", "doc_id"])
    texts = stored(first_rows.select(F.col("doc_id").alias("id"), "n_shingles", "signature", "bands"))
    docs = _without_repeats(docs, rows)
    keys = texts.select("id", F.explode("bands").alias("key"))
    hubs = F.array(F.min("id"), *[F.min_by("id", F.xxhash64("id", F.lit(i))) for i in range(1, HUBS)])
    buckets = keys.groupBy("key").agg(F.array_distinct(hubs).alias("hubs"), F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(buckets, "key"))

    spokes = members.select(F.explode("hubs").alias("hub"), "id").where("id <> hub")
    spokes = spokes.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = stored(confirmed(_likely(spokes, texts, threshold), docs, threshold, width))

    groups = connected_components(links)
    placed = (
        members.where("members > 2").select("key", "id", F.col("hubs")[0].alias("first"))
        .join(groups, "id", "left")
        .join(groups.select(F.col("id").alias("first"), F.col("component").alias("first_group")), "first", "left")
        .select("key", "id", "first", F.coalesce("component", "id").alias("own"), F.coalesce("first_group", "first").alias("main"))
        .join(texts, "id")
    )
    apart = placed.where("own <> main").select("key", *[F.col(c).alias(f"{c}_a") for c in ("id", "own", "n_shingles", "signature", "bands")])
    rest = apart.join(placed, "key").where(
        (F.col("own") != F.col("own_a"))
        & (F.array_min(F.array_intersect("bands", "bands_a")) == F.col("key"))  # once, not in every shared bucket
        & _possible(threshold, "", "_a")
    )
    rest = stored(rest.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct())
    if not rest.isEmpty():
        groups = connected_components(links.union(confirmed(rest, docs, threshold, width).select("a", "b")))

    found = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("group"))
    grouped = rows.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _without_repeats(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, each text once per id; only texts of ids with repeated rows are shuffled."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    repeated = stored(rows.where("digest is not null and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    once = docs.join(small_side(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return stored(docs.join(small_side(repeated), "doc_id", "left_anti").union(once))


def _possible(threshold: float, a: str, b: str) -> Column:
    """Whether a pair is small or its packed signatures do not rule the threshold out; ``a`` and ``b`` end its columns' names."""
    small = F.least(f"n_shingles{a}", f"n_shingles{b}") < FEWEST
    return small | (estimated_similarity(F.col(f"signature{a}"), F.col(f"signature{b}")) >= threshold - SLACK)


def _likely(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sizes and packed signatures do not rule the threshold out."""
    first, second = (texts.select(F.col("id").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("n_shingles", "signature")]) for c in "ab")
    return pairs.join(first, "a").join(second, "b").where(_possible(threshold, "_a", "_b")).select("a", "b")
