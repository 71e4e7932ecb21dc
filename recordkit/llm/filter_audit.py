"""How quality filters interact: what each removes in every order, kept current as files arrive."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from recordkit.llm.storage import stored

# Filters by letter: few words, repeated words, capital letters, markup characters, copies.
FILTERS = "ABCDE"
FEW_WORDS, REPEATED_WORDS, CAPITALS, MARKUP, COPY = (1 << i for i in range(5))
# Marks beyond the filters: the document is labelled good or toxic.
GOOD, TOXIC = 32, 64
_CAPITALS = bytes(range(65, 91))
_MARKUP = re.compile(rb"[#$%&*|]")
_COUNTS = "part string, marks int, n long"
_NO_ID = (1 << 63) - 1


def own_marks(text: bytes, n_chars: int) -> int:
    """The filters that a text fails by itself; words lie between ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        FEW_WORDS * (len(words) < 100)
        | REPEATED_WORDS * (100 * len(set(words)) < 80 * len(words))
        | CAPITALS * (100 * capitals > 10 * n_chars)
        | MARKUP * bool(_MARKUP.search(text))
    )


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests = [blake2b(text, digest_size=16).digest() for text in batch["text"]]
        marks = [own_marks(text, n) for text, n in zip(batch["text"], batch["n_chars"])]
        yield batch[["doc_id", "part"]].assign(digest=digests, marks=marks)


_RIVALS = "digest binary, doc_id long, part string, marks int, n long"


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of equal texts that lie together, leave the smallest id open; the others are copies in any case.

    Open rows have ``n`` 0, copies are counted. However common a text is, few rows of it go on.
    """
    order = ["digest", "doc_id", "part", "marks"]
    for batch in batches:
        rows = batch.sort_values(order)
        copy = rows["digest"].duplicated()
        copies = rows[copy].groupby(["digest", "part", "marks"], as_index=False).agg(doc_id=("doc_id", "min"), n=("marks", "size"))
        yield pd.concat([rows[~copy].assign(n=0), copies])[["digest", "doc_id", "part", "marks", "n"]]


_FIRSTS = "digests binary, doc_ids array<long>, parts array<string>, marks array<int>"


def _decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count the rows of some texts; the smallest id so far of each, with its marks, is kept as state.

    A smaller id takes back the count of the one before it and counts that as a copy.
    """
    first = {}
    if state.exists:
        digests, *held = state.get
        first = {digests[16 * i : 16 * i + 16]: row for i, row in enumerate(zip(*held))}
    changes: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        for digest, doc_id, part, marks, n in zip(*(batch[c].tolist() for c in ("digest", "doc_id", "part", "marks", "n"))):
            if n:
                changes[part, marks | COPY] += n
                continue
            row, before = (doc_id, part, marks), first.get(digest)
            if before is not None and before < row:
                changes[part, marks | COPY] += 1
                continue
            first[digest] = row
            changes[part, marks] += 1
            if before is not None:
                changes[before[1:]] -= 1
                changes[before[1], before[2] | COPY] += 1
    state.update((b"".join(first), *map(list, zip(*first.values()))) if first else (b"", [], [], []))
    parts, marks = zip(*changes) if changes else ((), ())
    yield pd.DataFrame({"part": parts, "marks": marks, "n": changes.values()})


def count_marks(documents: DataFrame, labels: DataFrame, folder: str, state_keys: int = 1 << 15) -> DataFrame:
    """Read all files that a stream of ``documents`` holds by now and count documents by ``part`` and ``marks``.

    ``documents`` is a streaming DataFrame with ``doc_id``, ``text`` and ``lang`` (the part), ``labels``
    has ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. A null text or part is empty, a
    null id larger than any other. Of rows with equal id and text, one counts as the original.

    ``folder`` is shared storage for progress, state and counts. A later call with the same folder goes on
    with the files that are new, and a stopped one is resumed without loss or repeats. Texts are dealt by
    their digests to ``state_keys`` keys of the stream's state, which are handed to Python one by one and
    written whole: take one for every ten to thousand texts expected, and keep it for the life of a folder.
    """
    spark = documents.sparkSession
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("label")
    )
    labelled = stored(labelled.where("label > 0"))

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        text.cast("binary").alias("text"), F.char_length(text).alias("n_chars"),
    )
    judged = rows.mapInPandas(_judge, "doc_id long, part string, digest binary, marks int")
    marked = judged.join(labelled, "doc_id", "left").withColumn("marks", F.col("marks") + F.coalesce("label", F.lit(0)))
    rivals = marked.select("digest", "doc_id", "part", "marks").mapInPandas(_settle, _RIVALS)
    changes = rivals.withColumn("key", F.pmod(F.xxhash64("digest"), F.lit(state_keys))).groupBy("key").applyInPandasWithState(
        _decide, _COUNTS, _FIRSTS, "update", GroupStateTimeout.NoTimeout
    )

    def add(batch: DataFrame, number: int) -> None:
        # A batch that is run again after a stop writes its own counts anew.
        batch.groupBy("part", "marks").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    spark.createDataFrame([], _COUNTS).write.mode("ignore").parquet(f"{folder}/counts/batch=-1")
    query = changes.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
    query.start().awaitTermination()
    counts = spark.read.schema(_COUNTS).parquet(f"{folder}/counts").groupBy("part", "marks").agg(F.sum("n").alias("n"))
    return counts.where("n <> 0")


def compare_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes in every order of the filters, from documents counted by ``part`` and ``marks``.

    Returns one row per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (they fail its filter, but went earlier), ``unique_fails`` (they fail no other),
    ``good_lost`` and ``toxic_lost`` (removed ones labelled so) and ``shapley`` (removed by the filter
    over all orders). Zeros are included.
    """
    spark, bit = counts.sparkSession, {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [
        ("".join(order), i + 1, bit[f], sum(bit[e] for e in order[:i])) for order in permutations(FILTERS) for i, f in enumerate(order)
    ]
    # Orders in which the same filters went before a filter give it the same counts.
    cases = [F.struct(F.lit(own).alias("own"), F.lit(earlier).alias("earlier")) for own, earlier in sorted({s[2:] for s in steps})]
    rows = counts.withColumn("case", F.explode(F.array(*cases))).select("part", "marks", "n", "case.*")
    fails = F.col("marks").bitwiseAND((1 << len(FILTERS)) - 1)
    fails_own, gone = F.col("marks").bitwiseAND(F.col("own")) != 0, F.col("marks").bitwiseAND(F.col("earlier")) != 0
    removed = fails_own & ~gone
    labelled = lambda mark: F.col("marks").bitwiseAND(mark) != 0
    total = lambda kept, n=F.col("n"): F.sum(F.when(kept, n).otherwise(0)).cast("long")
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.col("n") * len(set(s[0] for s in steps)) / F.greatest(F.bit_count(fails), F.lit(1))
    found = rows.groupBy("part", "own", "earlier").agg(
        total(~fails_own & ~gone).alias("kept"), total(removed).alias("removed"), total(fails_own & gone).alias("redundant"),
        total(fails == F.col("own")).alias("unique_fails"), total(removed & labelled(GOOD)).alias("good_lost"),
        total(removed & labelled(TOXIC)).alias("toxic_lost"), total(fails_own, share.cast("long")).alias("shapley"),
    )
    table = spark.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    return found.join(F.broadcast(table), ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
