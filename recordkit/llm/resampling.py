"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.storage import stored

BUCKETS = 1 << 16
GRAM = 3
_BYTES_AT_ONCE = 1 << 20


def gram_counts(text: bytes | None) -> np.ndarray:
    """How many of a text's runs of three bytes fall in each hash bucket; long texts in pieces."""
    total = np.zeros(BUCKETS, np.int64)
    for first in range(0, len(text or b""), _BYTES_AT_ONCE):
        total += np.bincount(_grams(text[first : first + _BYTES_AT_ONCE + GRAM - 1]), minlength=BUCKETS)
    return total


def _grams(text: bytes) -> np.ndarray:
    line = np.frombuffer(text, np.uint8).astype(np.uint32)
    codes = line[:-2] << np.uint32(16) | line[1:-1] << np.uint32(8) | line[2:] if len(line) >= GRAM else line[:0]
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)


def quality_weights(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Log importance weight per n-gram of every document: target text against all text.

    The target model is fitted on labelled good documents, at most ``max_labelled`` labelled rows being
    used; the raw model counts the n-grams of all documents. Returns ``doc_id``, ``weight``, ``grams``
    and ``quality`` (the label, if used), one row per input row. A text under three bytes has weight 0.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(F.broadcast(known), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, quality in zip(batch["text"], batch["quality"]):
                found = gram_counts(text)
                raw += found
                if quality == 1:
                    target += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "target": target})[raw > 0]

    counts = rows.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    table = np.zeros((2, BUCKETS))
    for bucket, raw, target in counts.toLocalIterator():
        table[:, bucket] = raw, target
    # Half a count everywhere keeps unseen n-grams possible; the raw model is put on the target's scale first.
    table[0] *= max(1.0, table[1].sum()) / max(1.0, table[0].sum())
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True)
    ratio = np.log(shares[1] / shares[0])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                total = sum((float(ratio[_grams(text[i : i + _BYTES_AT_ONCE + GRAM - 1])].sum()) for i in range(0, len(text or b""), _BYTES_AT_ONCE)), 0.0)
                grams = max(0, len(text or b"") - GRAM + 1)
                found.append((total / max(1, grams), grams))
            weights, grams = zip(*found) if found else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "weight": weights, "grams": grams, "quality": batch["quality"].astype("Int64")})

    return rows.mapInPandas(weigh, "doc_id long, weight double, grams long, quality int")


def decision_level(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that splits good from bad with the highest mean share of right decisions."""
    if not len(weights) or good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    bad_below, good_below = np.cumsum(~good) / (~good).sum(), np.cumsum(good) / good.sum()
    best = int(np.argmax(bad_below - good_below))
    return float(weights[best] if best + 1 == len(weights) else (weights[best] + weights[best + 1]) / 2)


def resample_by_quality(docs: DataFrame, labels: DataFrame, keep: int | None = None, temperature: float = 0.001, max_labelled: int = 20_000, seed: int = 3) -> DataFrame:
    """Choose the documents that look like the labelled good ones, by Gumbel top-k on importance weights.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad).
    Every document's weight gets Gumbel noise times ``temperature`` and the ``keep`` highest are kept,
    which samples without replacement in proportion to exp(weight / temperature). A low temperature
    leaves chance only what lies close to the cut. Without ``keep`` it is the number of documents whose
    weight reaches the level that best splits the labelled rows. Returns ``doc_id``, ``weight`` and
    ``kept``, one row per input row.

    Without labels of both kinds and without ``keep`` everything is kept. Texts too short to judge are
    kept, as are nulls, and count towards ``keep``. Repeated rows get the same noise; rows that tie at
    the cut are all kept.
    """
    weighed = stored(quality_weights(docs, labels, max_labelled))
    judged = weighed.where("quality is not null and grams > 0").select("weight", "quality").toPandas()
    level = decision_level(judged["weight"].to_numpy(float), judged["quality"].to_numpy() == 1)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "weight"), 11) + 0.5) / float(1 << 53)
    score = F.when(F.col("grams") > 0, F.col("weight") - temperature * F.log(-F.log(uniform))).otherwise(float("inf"))
    scored = stored(weighed.select("doc_id", "weight", score.alias("score"), ((F.col("weight") >= level) | (F.col("grams") == 0)).alias("reaches")))
    k = scored.where("reaches").count() if keep is None else keep
    return scored.select("doc_id", "weight", (F.col("score") >= kth_highest(scored, "score", k)).alias("kept"))


def kth_highest(df: DataFrame, column: str, k: int, enough: int = 10_000) -> float:
    """The k-th highest value of a stored column, found by counting in ever finer bins."""
    values = df.select(F.col(column).alias("value")).where("value < double('inf')")
    k -= df.count() - values.count()
    if k <= 0:
        return float("inf")
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while True:
        inside = values.where(F.col("value").between(low, high))
        if high <= low or inside.limit(enough + 1).count() <= enough:
            found = sorted((r[0] for r in inside.collect()), reverse=True) if high > low else [low] * k
            return found[min(k, len(found)) - 1] if found else float("-inf")
        width = (high - low) / 1024
        bins = inside.groupBy(F.least(F.lit(1023), F.floor((F.col("value") - low) / width)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        for n, low, high in [tuple(r)[1:] for r in bins.orderBy(F.desc("bin")).collect()]:
            if k <= n:
                break
            k -= n
