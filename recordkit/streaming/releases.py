"""A stream of whole index releases: each is applied completely or not at all, and logged.

A release arrives as many files. Its lines are stored first, in a partition of their own, and only then is
the release announced by one small file. The stream reads the announcements, so its progress counts whole
releases, whatever their number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.clean import stamp_lineage
from recordkit.operators.vintages import failing_series, key_check, passing_snapshots
from recordkit.plans.index import IndexTables, ingest_release_files
from recordkit.sources import TableStore, read_table, shared_work_dir
from recordkit.streaming._common import run

TABLE, LOG, LINES = "index_by_release", "index_load_log", "index_release_snapshots"
_ANNOUNCEMENT = "release_date DATE, published_at TIMESTAMP_NTZ, file_count BIGINT"
_LOG_DDL = "release_date DATE, file_count BIGINT, failed_series BIGINT, new_months BIGINT, revised_months BIGINT, unchanged_months BIGINT"


def announce_releases(spark: SparkSession, arrived: DataFrame, folder: str) -> None:
    """Write one file per release (``release_date``, ``published_at``, ``file_count``), oldest first.

    Call it when the lines of these releases are stored. A release announced before is not announced again.
    """
    # One row per release, and each release is one load.
    for release in arrived.orderBy("release_date").collect():
        one = spark.createDataFrame([release], _ANNOUNCEMENT).coalesce(1)
        one.write.mode("ignore").parquet(f"{folder}/{release.release_date.isoformat()}")


def apply_release(tables: IndexTables, release: dict) -> None:
    """Upsert one stored release into the table and log what it changes.

    Its log row is written before the table is touched. A run that was stopped in between finds the row,
    keeps it and upserts again, which gives the same table, so every release is counted once.
    """
    store, day = tables.store, F.lit(release["release_date"])
    lines = store.read(LINES).where(F.col("release_date") == day)
    checks = key_check(lines).checkpoint()
    snapshot = passing_snapshots(lines, checks).select("series_code", "dates", "cpi").checkpoint()
    if store.read(LOG).where(F.col("release_date") == day).isEmpty():
        held = tables.read(TABLE).select("series_code", "dates", F.struct("cpi").alias("held"))
        found = snapshot.join(held, ["series_code", "dates"], "left")
        same = F.col("held.cpi").eqNullSafe(F.col("cpi"))
        changes = found.agg(
            F.count_if(F.col("held").isNull()).alias("new_months"),
            F.count_if(F.col("held").isNotNull() & ~same).alias("revised_months"),
            F.count_if(F.col("held").isNotNull() & same).alias("unchanged_months"),
        )
        failed = failing_series(checks).agg(F.count("*").alias("failed_series"))
        # Both sides are one row of totals.
        row = failed.join(changes, F.lit(True)).withColumns({"release_date": day, "file_count": F.lit(release["file_count"])})
        store.append(LOG, row)
    tables.upsert(TABLE, stamp_lineage(snapshot, release["release_date"].isoformat(), release["published_at"]))


def load_announced(spark: SparkSession, store: TableStore, announced: str, checkpoint_dir: str, releases_per_batch: int = 1) -> DataFrame:
    """Apply all releases announced since the last call, in order; returns the log of all loads so far."""
    store.create_if_absent(LOG, _LOG_DDL)
    tables = IndexTables(store)
    tables.create(TABLE)
    stream = spark.readStream.schema(_ANNOUNCEMENT).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", releases_per_batch)

    def apply(batch: DataFrame, number: int) -> None:
        for release in batch.orderBy("release_date").collect():
            apply_release(tables, release.asDict())

    run(stream.parquet(announced).writeStream.foreachBatch(apply), checkpoint_dir, available_now=True)
    return store.read(LOG)


def release_load_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load all delivered release files release by release; what each release changed in the stored table.

    A series that fails the key check in a release is skipped there. Files whose name the catalog lacks are
    listed in ``index_files_not_in_catalog``.
    """
    root = work_dir or shared_work_dir(spark, "index-releases")
    lines = ingest_release_files(spark, data_dir, root).withColumn("dates", F.coalesce("dates", F.lit("")))
    store = TableStore(spark, root)
    store.replace(LINES, lines.select("series_code", "dates", "cpi", "release_date"), ["release_date"])

    catalog = read_table(spark, data_dir, "index_releases")
    named = catalog.groupBy("file_name").agg(F.max(F.struct("release_date", "published_at")).alias("release"))
    files = read_table(spark, data_dir, "index_release_files").select("file_name").join(named, "file_name")
    arrived = files.groupBy("release.release_date").agg(F.max("release.published_at").alias("published_at"), F.count("*").alias("file_count"))
    announce_releases(spark, arrived, f"{root}/announced")
    return load_announced(spark, store, f"{root}/announced", f"{root}/progress")
