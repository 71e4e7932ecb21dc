"""SimHash fingerprints of documents and the search for close ones."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.llm.storage import small_side, stored

BITS = 64
# Eight counters of eight bits in one integer; over so many terms the highest stays clear of the sign.
_LANES = 0x0101010101010101
_BLOCK = 127
# Stands for a missing id, below all others.
_NO_ID = -(1 << 63)


def fingerprint(text: Column, width: int = 3) -> Column:
    """64-bit SimHash of a text; 0 for a text without words.

    Terms are runs of ``width`` lower-cased words (shorter at the text's end), weighted by how often
    they occur. Each term's hash votes for or against every bit. Votes are counted eight bits to an
    integer over a block of terms at a time, so that no count overflows and long texts need no wide sums.
    """
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def term_hashes(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, width)]))

    # Going through one-element arrays binds a value to a name, so that it is computed once.
    return F.transform(F.transform(F.array(words), term_hashes), _majority)[0]


def _majority(hashes: Column) -> Column:
    """The bits set in over half of the hashes."""
    zero = F.lit(0).cast("long")

    def lane_sums(own: Column, k: int) -> Column:
        return F.aggregate(own, zero, lambda done, h: done + F.shiftright(h, k).bitwiseAND(F.lit(_LANES)))

    def votes(block: Column) -> Column:
        own = F.slice(hashes, block * _BLOCK + 1, F.lit(_BLOCK))
        return F.array(*[lane_sums(own, k) for k in range(8)])

    def count(blocks: Column, place: Column) -> Column:
        lane = F.floor(place / 8).cast("int") * 8
        return F.aggregate(
            blocks, zero, lambda done, sums: done + F.call_function("shiftright", sums[place % 8], lane).bitwiseAND(F.lit(255))
        )

    def bits(blocks: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(BITS - 1)), zero,
            lambda value, place: value.bitwiseOR(
                F.when(2 * count(blocks, place) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(zero)
            ),
        )

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / _BLOCK).cast("int")), votes)
    return F.when(F.size(hashes) > 0, F.transform(F.array(blocks), bits)[0]).otherwise(zero)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def close_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct values of ``fingerprint`` that differ in 1 to ``radius`` bits.

    The 64 bits are cut into ``blocks``. Two fingerprints within the radius agree in at least
    ``blocks - radius`` whole blocks, so one table for each choice of that many blocks, keyed by their
    bits, brings every such pair together. A pair is returned from the first table that joins it.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [
        sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = F.lit([m - (1 << BITS) if m >> (BITS - 1) else m for m in masks])
    distinct = fingerprints.where("fingerprint is not null").select("fingerprint").distinct()
    tables = distinct.select("fingerprint", F.posexplode(signed).alias("table", "mask"))
    tables = tables.select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
    a, b = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first = F.array_position(F.transform(signed, lambda mask: differing.bitwiseAND(mask)), F.lit(0).cast("long")) - 1
    return a.join(b, ["table", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differing) <= radius) & (first == F.col("table"))
    ).select("a", "b")


def count_close(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_close``: how many other rows have a ``fingerprint`` that differs in at most ``radius`` bits.

    ``docs`` is read several times, so it should be stored.
    """
    rows = docs.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    pairs = stored(close_fingerprints(rows, radius))
    both = pairs.union(pairs.select("b", "a")).toDF("fingerprint", "other")
    near = both.join(rows.toDF("other", "near"), "other").groupBy("fingerprint").agg(F.sum("near").alias("near"))
    counts = rows.join(near, "fingerprint", "left").select("fingerprint", (F.col("rows") - 1 + F.coalesce("near", F.lit(0))).alias("n_close"))
    return docs.join(counts, "fingerprint")


def edit_probe(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, to see how well fingerprints tell an edit from another text.

    ``docs`` needs ``doc_id`` and ``text``; a null text is taken as empty. In the edited copy the last
    quarter of the characters is replaced by as many from the start of the next document by id; the
    last document is followed by the first. Returns ``doc_id``, ``n_chars``, ``edited_text``,
    ``fingerprint``, ``edited_fingerprint``, ``next_fingerprint``, one row per input row.

    Rows without an id come first; rows that share an id follow each other by the hash of their text,
    and equal rows count as one document, with a result row for each. Rows are put in order by ranges of the id, so the
    next document is found within a range, or at the start of the next range.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), text.alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))

    order = rows.select("id", "tie", F.length("text").alias("n_chars")).distinct()
    order = stored(order.repartitionByRange("id", "tie").withColumn("range", F.spark_partition_id()))
    key = F.struct("id", "tie", "n_chars")
    lasts = order.groupBy("range").agg(F.max(key).alias("last"))
    lasts = lasts.select("range", F.lag("last").over(Window.orderBy("range")).alias("before"), F.max("last").over(Window.partitionBy()).alias("final"))
    own = order.withColumn("previous", F.lag(key).over(Window.partitionBy("range").orderBy("id", "tie")))
    own = own.join(small_side(stored(lasts)), "range").select("id", "tie", F.coalesce("previous", "before", "final").alias("to"))

    # Both uses of the texts need the same columns, so the texts are shuffled once for the two.
    texts = rows.select("id", "tie", "text", fingerprint(F.col("text")).alias("fingerprint"))
    starts = texts.join(own, ["id", "tie"]).select(
        F.col("to.id").alias("id"), F.col("to.tie").alias("tie"),
        F.substring("text", F.lit(1), F.floor(F.col("to.n_chars") / 4).cast("int")).alias("start"),
        F.col("fingerprint").alias("next_fingerprint"),
    ).dropDuplicates(["id", "tie"])
    n_chars = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), (n_chars - F.floor(n_chars / 4)).cast("int")), "start")
    return texts.join(starts, ["id", "tie"]).select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), n_chars.cast("long").alias("n_chars"),
        edited.alias("edited_text"), "fingerprint", "next_fingerprint",
    ).withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
