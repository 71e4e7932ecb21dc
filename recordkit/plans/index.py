"""Jobs over the index releases (``index_releases`` catalog, ``index_vintages`` lines, ``snapshot_pulls`` log).

The three target tables ``index_append``, ``index_trunc`` and ``index_inc`` are keyed by
``(series_code, dates)`` and hold ``cpi`` with lineage (``source_vintage``, ``loaded_at``). They are
partitioned by a hash of the series, so that a load writes only what changes. A load
resolves the release current at the pull date, normalizes it, key-checks every series (failing
series are skipped and keep their rows), stamps it and applies one method. Only the chosen release
date reaches the driver; scans, checks, joins and writes run on executors, and every table switch
happens after the new version is completely written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import DECIMAL_NUMBER, lenient_number, strip_ws, timestamp_ntz_literal
from recordkit.operators.aggregate import top_per_group
from recordkit.operators.clean import stamp_lineage
from recordkit.operators.history import ValueHistory
from recordkit.operators.loads import (
    COLUMNS,
    LOADERS,
    METHODS,
    REPLAY_COLUMNS,
    REPLAY_DDL,
    TARGET_DDL,
    apply_pulls,
    changed_rows,
    check_method,
    judge_pulls,
    new_keys,
    stale_values,
)
from recordkit.operators.query import with_positions
from recordkit.operators.vintages import (
    catalog_check,
    diff_consecutive,
    failing_series,
    key_check,
    label,
    normalize_lines,
    passing_snapshots,
    release_as_of,
    release_row_counts,
    resolve_as_of,
    revision_counts,
    vintage_diff,
    yearly_change,
)
from recordkit.plans import _sql
from recordkit.sources import TableStore, read_csv_files, read_table, shared_work_dir, store_csv_files

TARGETS = ("index_append", "index_trunc", "index_inc")
INITIAL_PULL = "2024-01-15"
INITIAL_LOAD_TIME = datetime(2024, 1, 15)
UPDATE_PULL = "2025-02-15"
UPDATE_LOAD_TIME = datetime(2025, 2, 15)


class IndexSource:
    """Release lines and catalog with their normalized lines and per-release key checks."""

    def __init__(self, spark: SparkSession, lines: DataFrame, releases: DataFrame):
        self.spark = spark
        self.lines = lines
        self.releases = releases
        self.norm = normalize_lines(lines)
        self.checks = key_check(self.norm)
        self._checked: dict[object, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> IndexSource:
        """The ``index_vintages`` lines and ``index_releases`` catalog stored in ``data_dir``."""
        return cls(spark, read_table(spark, data_dir, "index_vintages"), read_table(spark, data_dir, "index_releases"))

    def materialize_checks(self) -> None:
        """Compute the key checks once and checkpoint them (one row per series and release).

        Jobs that consult the checks several times (snapshot filter, kept series, failure report)
        then read the small checkpointed result instead of re-aggregating every line each time.
        """
        self.checks = self.checks.checkpoint(eager=True)

    def resolve(self, pull_date: object) -> tuple[datetime, str]:
        day = release_as_of(self.releases, pull_date)
        return day, day.isoformat()

    def release_lines(self, release_date: object) -> DataFrame:
        return self.norm.where(F.col("release_date") == F.lit(release_date))

    def release_checks(self, release_date: object) -> DataFrame:
        """Key checks of one release, from its own lines only; checkpointed, as loads consult them twice."""
        if release_date not in self._checked:
            self._checked[release_date] = key_check(self.release_lines(release_date)).checkpoint()
        return self._checked[release_date]

    def snapshot(self, release_date: object) -> DataFrame:
        """Passing series of one release, exact repeats once: ``series_code, dates, cpi``."""
        lines = self.release_lines(release_date)
        return passing_snapshots(lines, self.release_checks(release_date)).select("series_code", "dates", "cpi")

    def failing(self, release_date: object) -> DataFrame:
        return failing_series(self.release_checks(release_date))


@dataclass
class LoadReport:
    table: str
    method: str
    vintage: str
    failing_series: DataFrame


FAILURES_TABLE = "index_load_failures"
FAILURES_DDL = "table_name STRING, method STRING, vintage STRING, series_code STRING"


class IndexTables:
    """Keyed index tables in a :class:`TableStore`, partitioned by a hash of the series into ``parts``."""

    def __init__(self, store: TableStore, parts: int = 16):
        self.store = store
        self.parts = parts

    def create(self, table: str) -> None:
        """Create an empty table unless it exists."""
        self.store.create_if_absent(table, f"{TARGET_DDL}, part INT", ["part"])

    def read(self, table: str) -> DataFrame:
        """The rows of a target table."""
        return self.store.read(table).select(*COLUMNS)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*COLUMNS, F.pmod(F.xxhash64("series_code"), F.lit(self.parts)).cast("int").alias("part"))

    def upsert(self, table: str, incoming: DataFrame, only_changed: bool = False) -> None:
        """Upsert stamped rows, one per key; partitions of series that they lack are not touched."""
        incoming = self._placed(changed_rows(self.read(table), incoming) if only_changed else incoming).checkpoint()
        # As many numbers as there are partitions, at most.
        touched = [r.part for r in incoming.select("part").distinct().collect()]
        if touched:
            current = self.store.read(table).where(F.col("part").isin(touched))
            self.store.write_partitions(table, self._placed(LOADERS["inc"](current, incoming, None)))


class IndexLoader(IndexTables):
    """Loads index releases into keyed target tables.

    An append only adds files. An upsert rewrites the partitions of the series that it brings, or only
    those with a new or revised month if it restamps nothing else. A truncate writes the whole table anew.

    Series whose snapshot fails the key check are skipped by every load; :meth:`flush_reports`
    records them in the ``index_load_failures`` table with the target, method and release they were
    skipped for, in one append for all loads of a job.
    """

    def __init__(self, source: IndexSource, store: TableStore, parts: int = 16):
        super().__init__(store, parts)
        self.source = source
        self._pending: list[DataFrame] = []

    def _report(self, tables: tuple[str, ...], method: str, vintage: str, failing: DataFrame) -> None:
        for t in tables:
            self._pending.append(
                failing.select(F.lit(t).alias("table_name"), F.lit(method).alias("method"),
                               F.lit(vintage).alias("vintage"), "series_code")
            )

    def flush_reports(self) -> DataFrame:
        """Append the skipped series of all loads so far to ``index_load_failures`` in one write."""
        self.store.create_if_absent(FAILURES_TABLE, FAILURES_DDL)
        if self._pending:
            out = self._pending[0]
            for r in self._pending[1:]:
                out = out.unionByName(r)
            self.store.append(FAILURES_TABLE, out)
            self._pending = []
        return self.store.read(FAILURES_TABLE)

    def _stage_snapshot(self, release_date: object, vintage: str, loaded_at: datetime) -> DataFrame:
        """Write the stamped snapshot once so every target loads the same rows without recomputing."""
        snap = stamp_lineage(self.source.snapshot(release_date), vintage, loaded_at).select(*COLUMNS)
        return self.store.replace(f"staged_{vintage.replace('-', '_')}", snap)

    def initialize(self, pull_date: object = INITIAL_PULL, loaded_at: datetime = INITIAL_LOAD_TIME,
                   targets: tuple[str, ...] = TARGETS) -> LoadReport:
        """Create the targets if absent and reset each to the release current at ``pull_date``."""
        release_date, vintage = self.source.resolve(pull_date)
        for t in targets:
            self.create(t)
        if len(targets) == 1:
            snap = stamp_lineage(self.source.snapshot(release_date), vintage, loaded_at)
            self.store.replace(targets[0], self._placed(snap), ["part"])
        else:
            staged = self._stage_snapshot(release_date, vintage, loaded_at)
            for t in targets:
                self.store.replace(t, self._placed(staged), ["part"])
        failing = self.source.failing(release_date)
        self._report(targets, "init", vintage, failing)
        return LoadReport(",".join(targets), "init", vintage, failing)

    def load(self, table: str, method: str, pull_date: object, loaded_at: datetime | None = None,
             only_changed: bool = False) -> LoadReport:
        """Apply the release current at ``pull_date`` to ``table`` by ``method``; returns the label.

        The method is checked before anything is read or written, and new files take effect only after
        all are written, so a failed load leaves the table intact.
        """
        check_method(method)
        loaded_at = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
        release_date, vintage = self.source.resolve(pull_date)
        incoming = stamp_lineage(self.source.snapshot(release_date), vintage, loaded_at)
        failing = self.source.failing(release_date)
        if method == "append":
            self.store.append_partitions(table, self._placed(new_keys(self.read(table), incoming)))
        elif method == "trunc":
            self.store.replace(table, self._placed(LOADERS[method](self.read(table), incoming, failing)), ["part"])
        else:
            self.upsert(table, incoming, only_changed)
        self._report((table,), method, vintage, failing)
        return LoadReport(table, method, vintage, failing)



def _loader(spark: SparkSession, data_dir: str, work_dir: str | None) -> IndexLoader:
    source = IndexSource.from_dir(spark, data_dir)
    return IndexLoader(source, TableStore(spark, work_dir or shared_work_dir(spark, "index")))


def _initialized(spark: SparkSession, data_dir: str, work_dir: str | None,
                 targets: tuple[str, ...] = TARGETS) -> IndexLoader:
    """A loader whose ``targets`` exist: as earlier runs left them in ``work_dir``, or else started with the
    release current at the default pull date."""
    loader = _loader(spark, data_dir, work_dir)
    absent = tuple(t for t in targets if not loader.store.exists(t))
    if absent:
        loader.initialize(targets=absent)
    return loader


def vintage_as_of(spark: SparkSession, data_dir: str, pull_date: object = UPDATE_PULL) -> DataFrame:
    """Every line of the release current at ``pull_date``, normalized, with its release label."""
    source = IndexSource.from_dir(spark, data_dir)
    release_date, vintage = source.resolve(pull_date)
    return source.release_lines(release_date).select("series_code", "dates", "cpi", F.lit(vintage).alias("source_vintage"))


def key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key check of every series snapshot in every release."""
    return IndexSource.from_dir(spark, data_dir).checks


def initialize(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create and reset the three targets to the release current at 2024-01-15; all rows, tagged."""
    loader = _loader(spark, data_dir, work_dir)
    loader.initialize()
    loader.flush_reports()
    return _tagged(loader.store)


def _tagged(store: TableStore) -> DataFrame:
    """The rows of the three targets with the name of their table."""
    frames = [store.read(t).select(F.lit(t).alias("table_name"), *COLUMNS) for t in TARGETS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _load_one(spark: SparkSession, data_dir: str, work_dir: str | None, table: str, method: str,
              only_changed: bool = False) -> DataFrame:
    loader = _initialized(spark, data_dir, work_dir, (table,))
    loader.load(table, method, UPDATE_PULL, UPDATE_LOAD_TIME, only_changed=only_changed)
    loader.flush_reports()
    return loader.read(table)


def load_append(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the release current at 2025-02-15: only unseen months are inserted."""
    return _load_one(spark, data_dir, work_dir, "index_append", "append")


def load_truncate(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Truncate and reload with the release current at 2025-02-15."""
    return _load_one(spark, data_dir, work_dir, "index_trunc", "trunc")


def load_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the release current at 2025-02-15, restamping every matched month."""
    return _load_one(spark, data_dir, work_dir, "index_inc", "inc")


def load_upsert_changed_only(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the 2025-02-15 release restamping only new or revised months."""
    return _load_one(spark, data_dir, work_dir, "index_inc", "inc", only_changed=True)


def load_by_method(spark: SparkSession, data_dir: str, method: str = "inc", pull_date: object = UPDATE_PULL,
                   loaded_at: datetime = UPDATE_LOAD_TIME, work_dir: str | None = None) -> DataFrame:
    """One pull end to end by a named method ('append', 'trunc' or 'inc'), into the table of earlier runs if there is one."""
    check_method(method)
    table = {"append": "index_append", "trunc": "index_trunc", "inc": "index_inc"}[method]
    loader = _initialized(spark, data_dir, work_dir, (table,))
    loader.load(table, method, pull_date, loaded_at)
    loader.flush_reports()
    return loader.read(table)


def compare_load_methods(spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 5) -> DataFrame:
    """Initialize, load 2025-02-15 by all three methods, report each series' last five months and size."""
    loader = _initialized(spark, data_dir, work_dir)
    for table, method in zip(TARGETS, ("append", "trunc", "inc")):
        loader.load(table, method, UPDATE_PULL, UPDATE_LOAD_TIME)
    loader.flush_reports()
    frames = []
    for t in TARGETS:
        rows = loader.read(t).withColumn("table_name", F.lit(t))
        sizes = rows.groupBy("table_name", "series_code").agg(F.count(F.lit(1)).alias("series_rows"))
        tail = top_per_group(rows, ["table_name", "series_code"], [F.col("dates").desc()], k, "tail_rank")
        frames.append(tail.join(sizes, ["table_name", "series_code"]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "series_code", "tail_rank", "dates", "cpi", "source_vintage", "series_rows")


def vintage_diff_releases(spark: SparkSession, data_dir: str, old_release: str = "2024-01-01",
                          new_release: str = "2025-02-01") -> DataFrame:
    """Key-by-key comparison of two releases; series failing the key check in either are left out."""
    source = IndexSource.from_dir(spark, data_dir)
    old_d, new_d = (datetime.fromisoformat(old_release).date(), datetime.fromisoformat(new_release).date())
    bad = source.failing(old_d).unionByName(source.failing(new_d)).select("series_code").distinct()
    old = source.snapshot(old_d).join(bad, "series_code", "left_anti")
    new = source.snapshot(new_d).join(bad, "series_code", "left_anti")
    return vintage_diff(old, new)


def vintage_diff_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of new, revised, unchanged and dropped months per series and consecutive release pair."""
    source = IndexSource.from_dir(spark, data_dir)
    return diff_consecutive(source.norm, source.checks, source.releases)


def table_ordered(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The initialized ``index_trunc`` table whole, with its position by series then month."""
    loader = _initialized(spark, data_dir, work_dir, ("index_trunc",))
    loader.flush_reports()
    return with_positions(loader.read("index_trunc"), ["series_code", "dates"])


def pulls_resolve_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged pull: the release current at its pull date and that series' snapshot size."""
    pulls = read_table(spark, data_dir, "snapshot_pulls")
    releases = read_table(spark, data_dir, "index_releases")
    resolved = resolve_as_of(pulls, F.to_date("pull_date"), releases)
    sizes = read_table(spark, data_dir, "index_vintages").groupBy("series_code", "release_date").agg(
        F.count(F.lit(1)).alias("snapshot_lines")
    )
    return resolved.join(sizes, ["series_code", "release_date"], "left").select(
        "pull_id", "series_code", "pull_date", label("release_date").alias("vintage"),
        F.coalesce("snapshot_lines", F.lit(0)).cast("long").alias("snapshot_lines"),
    )


def replay_pull_log(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Replay the pull log in (run_at, pull_id) order onto ``index_replay`` and return the table.

    Every pull is recorded in ``index_pull_log`` as applied or rejected with its reason. A rerun
    resumes after the last recorded pull: only later pulls are judged and applied, the table is
    written first and the log after it, and re-applying a batch is idempotent, so a stop between
    the two writes neither loses nor doubles a pull.
    """
    store = store or TableStore(spark, work_dir or shared_work_dir(spark, "index-replay"))
    source = IndexSource.from_dir(spark, data_dir)
    source.materialize_checks()
    store.create_if_absent("index_replay", REPLAY_DDL)
    store.create_if_absent(
        "index_pull_log",
        "pull_id BIGINT, series_code STRING, run_at TIMESTAMP_NTZ, method STRING, vintage STRING, "
        "status STRING, reason STRING",
    )
    log = store.read("index_pull_log")
    last = log.agg(F.max(F.struct("run_at", "pull_id")).alias("m")).first()["m"]
    pulls = read_table(spark, data_dir, "snapshot_pulls")
    if last is not None:
        last_run = timestamp_ntz_literal(last["run_at"])
        pulls = pulls.where(
            (F.col("run_at") > last_run) | ((F.col("run_at") == last_run) & (F.col("pull_id") > F.lit(last["pull_id"])))
        )
    resolved = resolve_as_of(pulls, F.to_date("pull_date"), source.releases)
    judged = judge_pulls(resolved, source.checks)
    applied = judged.where(F.col("status") == "applied").select("pull_id", "series_code", "run_at", "method", "release_date")
    snapshots = passing_snapshots(source.norm, source.checks)
    nxt = apply_pulls(store.read("index_replay"), applied, snapshots)
    store.replace("index_replay", nxt.select(*REPLAY_COLUMNS))
    store.append(
        "index_pull_log",
        judged.select("pull_id", "series_code", "run_at", "method", label("release_date").alias("vintage"),
                      "status", "reason"),
    )
    return store.read("index_replay")


def release_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch equivalent of upserting every release in order: each key at its latest passing release."""
    source = IndexSource.from_dir(spark, data_dir)
    snaps = passing_snapshots(source.norm, source.checks)
    pub = source.releases.select("release_date", "published_at")
    latest = snaps.groupBy("series_code", "dates").agg(F.max_by(F.struct("release_date", "cpi"), "release_date").alias("w"))
    return latest.join(pub, latest["w.release_date"] == pub["release_date"]).select(
        "series_code", "dates", F.col("w.cpi").alias("cpi"), label("w.release_date").alias("source_vintage"),
        F.col("published_at").alias("loaded_at"),
    )


def yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of every series month against the same month a year earlier, at latest values."""
    return yearly_change(release_stream_final(spark, data_dir))


def release_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases without lines and lines without a release, for the current and the proposed catalog."""
    catalogs = {name: read_table(spark, data_dir, table) for name, table in
                (("current", "index_releases"), ("draft", "index_catalog_draft"))}
    return catalog_check(read_table(spark, data_dir, "index_vintages"), catalogs)


def ingest_release_files(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the lines of all delivered release files, dated by the catalog through their file name.

    Files whose name the catalog lacks are listed in ``index_files_not_in_catalog`` and not stored.
    """
    files = read_table(spark, data_dir, "index_release_files")
    catalog = read_table(spark, data_dir, "index_releases").groupBy("file_name").agg(F.max("release_date").alias("release_date"))
    store = TableStore(spark, work_dir or shared_work_dir(spark, "index"))

    def dated(records: DataFrame) -> DataFrame:
        dates = strip_ws(F.col("date"))
        return records.join(catalog, "file_name").select(
            "file_id", "record_number", "series_code", "release_date",
            F.when(dates != "", dates).alias("dates"), lenient_number(F.col("cpi"), DECIMAL_NUMBER).alias("cpi"),
        )

    lines = store_csv_files(store, "index_release_lines", files, ["date", "cpi"], dated)
    store.replace("index_files_not_in_catalog", files.drop("content").join(catalog, "file_name", "left_anti"))
    return lines


def catalog_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered index lines whose release date changes, appears or disappears under a proposed catalog.

    Both proposals are compared with the current catalog by file name first; only the files whose date
    differs are then parsed.
    """
    dates = lambda table: read_table(spark, data_dir, table).groupBy("file_name").agg(F.max("release_date").alias("release_date"))
    files = read_table(spark, data_dir, "index_release_files")
    dated = files.select("file_id", "file_name").join(dates("index_releases").withColumnRenamed("release_date", "old_release_date"), "file_name", "left")
    moved = None
    for name in ("draft", "redraft"):
        new = dates(f"index_catalog_{name}").withColumnRenamed("release_date", "new_release_date")
        one = dated.join(new, "file_name", "left").where("not (old_release_date <=> new_release_date)").withColumn("catalog", F.lit(name))
        moved = one if moved is None else moved.union(one)
    moved = moved.drop("file_name").checkpoint()
    status = F.when(F.col("old_release_date").isNull(), "gained").when(F.col("new_release_date").isNull(), "lost").otherwise("changed")
    records = read_csv_files(files.join(moved.select("file_id").distinct(), "file_id", "left_semi"), ["date", "cpi"]).where("rejected is null")
    months = strip_ws(F.col("date"))
    return records.withColumn("dates", F.when(months != "", months)).join(moved, "file_id").select(
        "catalog", "file_id", "record_number", "series_code", "dates", "old_release_date", "new_release_date", status.alias("status")
    )


def load_all_releases(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Initialize the three tables with the first release, then load every later one into them.

    Every release is a run of its own, which opens the tables as the run before it stored them.
    """
    root = work_dir or shared_work_dir(spark, "index")
    releases = read_table(spark, data_dir, "index_releases").select("release_date", "published_at")
    # The catalog has one row per release, and each release is one load.
    for n, (release_date, published_at) in enumerate(releases.orderBy("release_date").collect()):
        loader = _loader(spark, data_dir, root)
        if n == 0:
            loader.initialize(release_date, published_at)
        else:
            for table, method in zip(TARGETS, METHODS):
                loader.load(table, method, release_date, published_at)
        loader.flush_reports()
    return _tagged(TableStore(spark, root))


def new_keys_candidates(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows of the 2025-02-01 release (passing series) whose month is not yet in the initialized table."""
    loader = _initialized(spark, data_dir, work_dir, ("index_append",))
    loader.flush_reports()
    release_date, _ = loader.source.resolve(UPDATE_PULL)
    return new_keys(loader.read("index_append"), loader.source.snapshot(release_date)).select(
        "series_code", "dates", "cpi"
    )


def append_stale_values(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Months whose append-loaded value differs from the latest release's (append missed revisions)."""
    loader = _initialized(spark, data_dir, work_dir, ("index_append",))
    report = loader.load("index_append", "append", UPDATE_PULL, UPDATE_LOAD_TIME)
    loader.flush_reports()
    release_date, _ = loader.source.resolve(UPDATE_PULL)
    return stale_values(loader.read(report.table), loader.source.snapshot(release_date))


def value_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every index value with the first and last release it held in, kept as a stored history.

    Past releases start the history in one pass; releases that are new since the last run, and the latest
    one in any case, are then added one by one. A series that fails the key check in a release counts as
    absent from it.
    """
    source = IndexSource.from_dir(spark, data_dir)
    history = ValueHistory(TableStore(spark, work_dir or shared_work_dir(spark, "index-history")))
    # The catalog has one row per release, and each release is one load.
    dates = [r.release_date for r in source.releases.select("release_date").distinct().orderBy("release_date").collect()]
    taken = history.latest()
    if taken is None:
        taken = dates[-2:][0] if dates else None
        past = F.col("release_date") <= F.lit(taken)
        lines = source.norm.where(past)
        history.start(passing_snapshots(lines, key_check(lines)), source.releases.where(past))
    for release_date in dates:
        if release_date > taken:
            history.add(release_date, source.snapshot(release_date))
    return history.read()


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series month across all releases: carriers, distinct values, first and last value."""
    return revision_counts(IndexSource.from_dir(spark, data_dir).norm)


def release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct months and month range of every series in every release."""
    return release_row_counts(read_table(spark, data_dir, "index_vintages"))


# Reference SQL (DuckDB) over views index_vintages, index_releases and snapshot_pulls.
_DATES = _sql.stripped("period")
_CPI = _sql.lenient_double("value_text", r"^[+-]?\d+(\.\d+)?$")

VINTAGE_AS_OF_SQL = f"""
SELECT series_code, {_DATES} AS dates, {_CPI} AS cpi, strftime(release_date, '%Y-%m-%d') AS source_vintage
FROM index_vintages
WHERE release_date = (SELECT MAX(release_date) FROM index_releases WHERE release_date <= DATE '2025-02-15')"""

KEY_CHECK_SQL = f"""
WITH n AS (SELECT series_code, release_date, {_DATES} AS dates, {_CPI} AS cpi FROM index_vintages),
k AS (SELECT series_code, release_date, dates, COUNT(*) AS lines,
        COUNT(DISTINCT cpi) + MAX(CASE WHEN cpi IS NULL THEN 1 ELSE 0 END) AS vals
      FROM n GROUP BY ALL)
SELECT series_code, release_date, SUM(lines)::BIGINT AS line_count,
  COUNT(*) FILTER (WHERE lines > 1) AS repeated_keys, COUNT(*) FILTER (WHERE vals > 1) AS conflicting_keys,
  COALESCE(SUM(lines) FILTER (WHERE dates = ''), 0)::BIGINT AS blank_keys,
  COUNT(*) FILTER (WHERE vals > 1) = 0 AND COALESCE(SUM(lines) FILTER (WHERE dates = ''), 0) = 0 AS passed
FROM k GROUP BY ALL"""

RELEASE_ROW_COUNTS_SQL = f"""
SELECT series_code, release_date, COUNT(*) AS line_count,
  COUNT(DISTINCT NULLIF({_DATES}, '')) AS distinct_months,
  MIN(NULLIF({_DATES}, '')) AS first_month, MAX(NULLIF({_DATES}, '')) AS last_month
FROM index_vintages GROUP BY ALL"""

PULLS_RESOLVE_VINTAGE_SQL = """
WITH p AS (
  SELECT p.*, (SELECT MAX(release_date) FROM index_releases r WHERE r.release_date <= CAST(p.pull_date AS DATE)) AS rel
  FROM snapshot_pulls p),
s AS (SELECT series_code, release_date, COUNT(*) AS n FROM index_vintages GROUP BY ALL)
SELECT p.pull_id, p.series_code, p.pull_date, strftime(p.rel, '%Y-%m-%d') AS vintage,
  COALESCE(s.n, 0)::BIGINT AS snapshot_lines
FROM p LEFT JOIN s ON s.series_code = p.series_code AND s.release_date = p.rel"""

VALUE_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT series_code, release_date, {_DATES} AS dates, {_CPI} AS cpi FROM index_vintages),
bad AS (SELECT DISTINCT series_code, release_date FROM
    (SELECT series_code, release_date, dates FROM l GROUP BY ALL HAVING COUNT(*) > 1 OR dates = '')),
n AS (SELECT release_date, row_number() OVER (ORDER BY release_date) AS number FROM index_releases),
g AS (SELECT l.*, number, number - row_number() OVER (PARTITION BY series_code, dates, cpi ORDER BY number) AS run
      FROM l JOIN n USING (release_date) ANTI JOIN bad USING (series_code, release_date))
SELECT series_code, dates, cpi, MIN(release_date) AS first_release, MAX(release_date) AS last_release,
  MAX(release_date) = (SELECT MAX(release_date) FROM index_releases) AS is_current
FROM g GROUP BY series_code, dates, cpi, run"""

REVISION_COUNTS_SQL = f"""
WITH l AS (SELECT DISTINCT series_code, release_date, {_DATES} AS dates, {_CPI} AS cpi FROM index_vintages),
r AS (SELECT series_code, dates, release_date, MIN(cpi) AS rel_cpi FROM l GROUP BY ALL)
SELECT a.series_code, a.dates, a.releases, a.distinct_values, a.first_release, a.last_release,
  f.rel_cpi AS first_cpi, z.rel_cpi AS last_cpi
FROM (SELECT series_code, dates, COUNT(DISTINCT release_date)::INTEGER AS releases,
        (COUNT(DISTINCT cpi) + MAX(CASE WHEN cpi IS NULL THEN 1 ELSE 0 END))::INTEGER AS distinct_values,
        MIN(release_date) AS first_release, MAX(release_date) AS last_release
      FROM l GROUP BY ALL) a
JOIN r f ON f.series_code = a.series_code AND f.dates = a.dates AND f.release_date = a.first_release
JOIN r z ON z.series_code = a.series_code AND z.dates = a.dates AND z.release_date = a.last_release"""
