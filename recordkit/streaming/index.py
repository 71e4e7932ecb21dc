"""Streaming upsert of index releases as they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordkit.operators.loads import COLUMNS, TARGET_DDL, load_upsert
from recordkit.operators.vintages import key_check, label, normalize_lines, passing_snapshots
from recordkit.sources import TableStore
from recordkit.streaming._common import read_landing, run


def latest_per_key(snapshots: DataFrame) -> DataFrame:
    """Within a batch of whole releases, each key at its latest release (applying them in order)."""
    w = snapshots.groupBy("series_code", "dates").agg(
        F.max_by(F.struct("release_date", "cpi"), "release_date").alias("_w")
    )
    return w.select("series_code", "dates", F.col("_w.release_date").alias("release_date"), F.col("_w.cpi").alias("cpi"))


def upsert_releases(spark: SparkSession, landing_dir: str, schema: T.StructType, releases: DataFrame,
                    store: TableStore, checkpoint_dir: str, table: str = "index_stream",
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert each arriving release into ``table``: passing series' keys take the release value,
    ``source_vintage`` the release label and ``loaded_at`` its publication time.

    One landing file holds one whole release, so every micro-batch holds whole releases; when a
    batch holds several, each key takes its value from the latest of them, as if they were applied
    in release order. The checkpoint records the files already applied, so a restart skips them.
    Each batch writes a new table version and then switches to it.
    """
    store.create_if_absent(table, TARGET_DDL)
    published = releases.select("release_date", "published_at")
    stream = read_landing(spark, landing_dir, schema, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        norm = normalize_lines(batch)
        snaps = passing_snapshots(norm, key_check(norm))
        incoming = latest_per_key(snaps).join(F.broadcast(published), "release_date").select(
            "series_code", "dates", "cpi", label("release_date").alias("source_vintage"),
            F.col("published_at").alias("loaded_at"),
        )
        store.replace(table, load_upsert(store.read(table), incoming).select(*COLUMNS))

    return run(stream.writeStream.foreachBatch(apply), checkpoint_dir, available_now)
