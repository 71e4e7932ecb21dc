"""A small versioned table store on top of the Spark catalog and Parquet.

Every table lives in its own folder under a root. Replacing a table writes a complete new
version folder first and only then repoints the catalog entry (``ALTER TABLE ... SET LOCATION``),
so a failed write leaves the previous version readable and intact. Appends go through
``insertInto``, whose job commit publishes all files of the batch at once.

Versions are numbered, and a store that opens an existing root takes up the newest complete version of
every table in it, so a later run goes on where an earlier one ended.

A table can be partitioned by columns; :meth:`TableStore.write_partitions` then replaces only the
partitions that the new rows belong to and leaves the files of all others alone.

The root must be storage every executor can reach (the cluster's shared checkpoint folder by
default, see :func:`shared_work_dir`), never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def shared_work_dir(spark: SparkSession, name: str = "recordkit") -> str:
    """A fresh folder for one run's tables, under the session's ``spark.checkpoint.dir``.

    The folder name is unique per call, so reruns never touch earlier output.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage (for example an object store "
            "or HDFS folder) so that written tables and streaming checkpoints survive executor loss"
        )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _by_partition(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """A writer that puts each partition's rows into few files; a very large partition is split."""
    return df.hint("rebalance", *columns).write.partitionBy(*columns) if columns else df.write


class TableStore:
    """Named Parquet tables in one catalog database whose files live under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"recordkit_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
        newest = {}
        for path in sorted(self._glob("*/v-*/_SUCCESS")):
            *_, name, version, _ = path.split("/")
            newest[name] = f"{self.root}/{name}/{version}"
        for name, location in newest.items():
            if self._glob("{*=*,*.parquet}", location):  # a partitioned table without rows has no files
                self.attach(name, location)

    def _glob(self, pattern: str, folder: str | None = None) -> list[str]:
        """Paths below the root or another folder, on whatever file system it is."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder or self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
        return [str(status.getPath()) for status in found or []]

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _new_location(self, name: str) -> str:
        last = max((int(path.rsplit("/v-", 1)[1]) for path in self._glob(f"{name}/v-*")), default=0)
        return f"{self.root}/{name}/v-{last + 1:08d}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create_if_absent(self, name: str, ddl: str, partitioned_by: Sequence[str] = ()) -> None:
        """Create an empty Parquet table with the given column DDL; an existing table is untouched."""
        parts = f"PARTITIONED BY ({', '.join(partitioned_by)}) " if partitioned_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING parquet {parts}"
            f"LOCATION '{self._new_location(name)}'"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def replace(self, name: str, df: DataFrame, partitioned_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version, then switch the table to it. Returns the stored table.

        ``df`` may read the table it replaces: the new version goes to a different folder. Earlier
        versions stay where they are; nothing is deleted. The table has the columns of ``df``, whatever
        it had before.
        """
        path = self._new_location(name)
        _by_partition(df, partitioned_by).mode("errorifexists").parquet(path)
        return self.attach(name, path)

    def attach(self, name: str, location: str) -> DataFrame:
        """Register an existing version folder (for example from an earlier session) as ``name``.

        The session catalog does not outlive the session; a new session attaches the folder that
        :meth:`location` reported for the last completed version.
        """
        if self.exists(name):
            columns = lambda df: [(field.name, field.dataType) for field in df.schema]
            partitioned = self.partition_columns(name) or self._glob("*=*", location)
            if not partitioned and columns(self.read(name)) == columns(self.spark.read.parquet(location)):
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(self.qualified(name))
                return self.read(name)
            # Only the entry goes; the files of a table with a location of its own stay.
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.catalog.createTable(f"{self.database}.{name}", path=location, source="parquet")
        self._refresh(name)
        return self.read(name)

    def _refresh(self, name: str) -> None:
        """Make the catalog see new files and partitions."""
        if self.partition_columns(name):
            self.spark.catalog.recoverPartitions(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by column name; the table must exist. Returns the stored table."""
        target = self.read(name)
        df.select(*target.columns).write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{name}") if c.isPartition]

    def append_partitions(self, name: str, df: DataFrame) -> None:
        """Append rows to a partitioned table as new files; the job's commit publishes them all at once."""
        _by_partition(df, self.partition_columns(name)).mode("append").parquet(self.location(name))
        self._refresh(name)

    def write_partitions(self, name: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for, and only those.

        ``df`` may read the table: the new files are written beside it and take the place of the old ones
        when all are complete, one partition after the other. Should the driver be lost in between, the
        files not yet moved lie in the table's ``.spark-staging`` folder; run the load again.
        """
        writer = _by_partition(df, self.partition_columns(name)).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location(name))
        self._refresh(name)
