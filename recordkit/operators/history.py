"""The history of index values over releases: one row for as long as a value held.

An interval is an unbroken run of releases that carry a month of a series with the same value, null being
a value. A release rarely changes more than the latest months, so the history is much smaller than the
releases themselves, and any of them can be rebuilt from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordkit.sources import TableStore

KEY = ["series_code", "dates"]
COLUMNS = [*KEY, "cpi", "first_release", "last_release"]
_ENDED_DDL = "series_code STRING, dates STRING, cpi DOUBLE, first_release DATE, last_release DATE, ended_by DATE"


def value_intervals(snapshots: DataFrame, releases: DataFrame) -> DataFrame:
    """All intervals of ``snapshots`` (``series_code``, ``release_date``, ``dates``, ``cpi``, one row per key).

    ``releases`` gives the order of release dates; rows of other dates are left out. Within a run of equal
    values the release's number and the row's place grow together, so their difference names the run. One
    shuffle serves the places and the grouping; a window holds one month's releases at most.
    """
    # One row per release.
    numbered = releases.select("release_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("release_date")))
    same_value = Window.partitionBy(*KEY, "cpi").orderBy("number")
    runs = snapshots.join(numbered, "release_date").withColumn("run", F.col("number") - F.row_number().over(same_value))
    return runs.groupBy(*KEY, "cpi", "run").agg(
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release")
    ).select(*COLUMNS)


def snapshot_at(history: DataFrame, release_date: date) -> DataFrame:
    """The snapshot of one release, rebuilt from its history."""
    return history.where(F.lit(release_date).between(F.col("first_release"), F.col("last_release"))).select(*KEY, "cpi")


class ValueHistory:
    """A stored history that takes one release after the other.

    Two tables hold it: ``<name>_open`` the intervals that reach the latest release, ``<name>_ended`` all
    others, partitioned by the release that ended them. A new release reads and rewrites the open
    intervals alone, however long the history is, and the ended ones only gain a partition. It counts
    as taken once the open table has switched to its new version: until then the new partition is
    ignored, and taking the release again writes the same one.
    """

    def __init__(self, store: TableStore, name: str = "index_value_history"):
        self.store, self._open, self._ended = store, f"{name}_open", f"{name}_ended"

    def latest(self) -> date | None:
        """The latest release taken."""
        if not self.store.exists(self._open):
            return None
        return self.store.read(self._open).agg(F.max("last_release")).first()[0]

    def start(self, snapshots: DataFrame, releases: DataFrame) -> None:
        """Begin the history with any number of past releases at once."""
        last = releases.agg(F.max("release_date")).first()[0]
        order = releases.select("release_date").distinct()
        # An interval is ended by the release after its last one.
        ends = order.select(F.col("release_date").alias("last_release"), F.lead("release_date").over(Window.orderBy("release_date")).alias("ended_by"))
        found = value_intervals(snapshots, releases).checkpoint()
        ended = found.where(F.col("last_release") < F.lit(last)).join(ends, "last_release").select(*COLUMNS, "ended_by")
        self.store.create_if_absent(self._ended, _ENDED_DDL, ["ended_by"])
        self.store.write_partitions(self._ended, ended)
        self._switch(found.where(F.col("last_release") == F.lit(last)), last)

    def add(self, release_date: date, snapshot: DataFrame) -> None:
        """Take the next release, given as ``series_code``, ``dates`` and ``cpi`` with one row per key."""
        before = self.latest()
        if before is None or release_date <= before:
            raise ValueError(f"release {release_date} does not follow the latest one taken ({before})")
        held = self._intervals().select(*KEY, F.struct("cpi", "first_release").alias("old"))
        now = snapshot.select(*KEY, F.struct("cpi").alias("new"))
        goes_on = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.cpi").eqNullSafe(F.col("new.cpi"))
        joined = held.join(now, KEY, "full_outer").withColumn("goes_on", goes_on).checkpoint()
        ended = joined.where("old is not null and not goes_on").select(
            *KEY, "old.*", F.lit(before).alias("last_release"), F.lit(release_date).alias("ended_by")
        )
        self.store.create_if_absent(self._ended, _ENDED_DDL, ["ended_by"])
        self.store.write_partitions(self._ended, ended)
        first = F.when(F.col("goes_on"), F.col("old.first_release")).otherwise(F.lit(release_date))
        self._switch(joined.where("new is not null").select(*KEY, "new.cpi", first.alias("first_release"), F.lit(release_date).alias("last_release")), release_date)

    def _switch(self, intervals: DataFrame, release_date: date) -> None:
        # One row without a series keeps the latest release even if it is empty.
        mark = intervals.sparkSession.range(1).select(*[
            F.lit(release_date if c == "last_release" else None).cast(intervals.schema[c].dataType).alias(c) for c in COLUMNS
        ])
        self.store.replace(self._open, intervals.select(*COLUMNS).union(mark))

    def _intervals(self) -> DataFrame:
        return self.store.read(self._open).where("series_code is not null")

    def read(self) -> DataFrame:
        """All intervals, with ``is_current`` for those that reach the latest release."""
        self.store.create_if_absent(self._ended, _ENDED_DDL, ["ended_by"])
        ended = self.store.read(self._ended).where(F.col("ended_by") <= F.lit(self.latest()))
        return self._intervals().withColumn("is_current", F.lit(True)).union(ended.select(*COLUMNS, F.lit(False).alias("is_current")))
