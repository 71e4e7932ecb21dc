"""Complaint counts that follow corrections: a file delivered again replaces what it added before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.operators.clean import COMPLAINT_REQUIRED, complaint_year
from recordkit.sources import TableStore, read_csv_files
from recordkit.streaming._common import read_landing, run

LEDGER, TOTALS, PARTS = "complaint_file_changes", "complaint_counts_by_year", 64
DELIVERY = "file_id BIGINT, version BIGINT, content STRING"
_COUNTS = ["row_count", "complaint_count"]
_LEDGER_DDL = "file_id BIGINT, version BIGINT, complaint_year DOUBLE, row_count BIGINT, complaint_count BIGINT, part INT"


def signed_changes(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the delivered ``files`` change: their own counts per year, less what the ledger holds for them.

    ``files`` has one version of each file. Every file gets a row even if nothing changes, so that the
    ledger knows its version.
    """
    records = read_csv_files(files, COMPLAINT_REQUIRED).where("rejected is null")
    added = records.select("file_id", "version", complaint_year(records).alias("complaint_year"), F.lit(1).alias("row_count"),
                           F.col("full_complaint_id").isNotNull().cast("int").alias("complaint_count"))
    versions = files.select("file_id", "version")
    taken_back = ledger.drop("version").join(versions, "file_id").select("file_id", "version", "complaint_year", *[(-F.col(c)).alias(c) for c in _COUNTS])
    seen = versions.select("*", F.lit(None).cast("double").alias("complaint_year"), *[F.lit(0).alias(c) for c in _COUNTS])
    changes = added.union(taken_back).union(seen).groupBy("file_id", "version", "complaint_year").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return changes.where("row_count <> 0 or complaint_count <> 0 or complaint_year is null")


def follow_deliveries(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the complaint files that have landed since the last call; returns the counts per year.

    ``landing_dir`` holds Parquet files of deliveries: ``file_id``, ``version`` (higher for a later one) and
    the CSV text ``content``. The latest version of a file counts. Only delivered files are parsed; what
    they had added before is known from a ledger of signed changes, of which only their partitions are read.
    A version that the ledger knows changes nothing, so a batch that runs again after a stop does no harm.
    """
    part = F.pmod(F.xxhash64("file_id"), F.lit(PARTS)).cast("int")
    store.create_if_absent(LEDGER, _LEDGER_DDL, ["part"])
    store.create_if_absent(TOTALS, "complaint_year DOUBLE, row_count BIGINT, complaint_count BIGINT")

    def count(batch: DataFrame, number: int) -> None:
        newest = batch.groupBy("file_id").agg(F.max("version").alias("version")).withColumn("part", part).checkpoint()
        # At most as many numbers as there are partitions.
        ledger = store.read(LEDGER).where(F.col("part").isin([r.part for r in newest.select("part").distinct().collect()]))
        known = ledger.groupBy("file_id").agg(F.max("version").alias("known"))
        new = newest.join(known, "file_id", "left").where("known is null or known < version").select("file_id", "version")
        files = batch.join(new, ["file_id", "version"]).dropDuplicates(["file_id", "version"]).select("file_id", "version", "content").checkpoint()
        changes = signed_changes(files, ledger).withColumn("part", part)
        store.append_partitions(LEDGER, changes)
        totals = store.read(LEDGER).groupBy("complaint_year").agg(*[F.sum(c).alias(c) for c in _COUNTS])
        store.replace(TOTALS, totals.where("row_count > 0"))

    stream = read_landing(spark, landing_dir, spark.createDataFrame([], DELIVERY).schema, max_files_per_trigger)
    run(stream.writeStream.foreachBatch(count), checkpoint_dir, available_now=True)
    return store.read(TOTALS)
