"""Streaming jobs on landed files, stopped and restarted from their checkpoints."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordkit.plans import index
from recordkit.sources import TableStore, read_table
from recordkit.streaming import index as index_stream


def _land(df, order_col, landing, parts, which):
    """Write the given parts of ``df`` (split at quantiles of ``order_col``) as a few files each."""
    keyed = df.withColumn("_k", F.unix_micros(F.col(order_col).cast("timestamp")))
    cuts = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.01)
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col("_k") > F.lit(c), 1).otherwise(0)
    keyed = keyed.withColumn("_b", bucket)
    for i in which:
        keyed.where(F.col("_b") == i).drop("_k", "_b").repartition(3).write.parquet(f"{landing}/chunk-{i:04d}")


def _multiset(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def test_release_stream_matches_batch(spark, odd, tmp_path):
    lines = read_table(spark, odd, "index_vintages")
    releases = read_table(spark, odd, "index_releases")
    order = [r[0] for r in releases.select("release_date").orderBy("release_date").collect()]
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "tables"))
    for i, d in enumerate(order):
        lines.where(F.col("release_date") == d).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")
        if i in (1, 4):
            index_stream.upsert_releases(spark, landing, lines.schema, releases, store, str(tmp_path / "ck"))
    index_stream.upsert_releases(spark, landing, lines.schema, releases, store, str(tmp_path / "ck"))
    assert _multiset(store.read("index_stream")) == _multiset(index.release_stream_final(spark, odd))
