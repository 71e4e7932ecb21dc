"""Keyed table loads as pure frame transformations: ``(current, incoming) -> next``.

Tables are keyed by ``(series_code, dates)`` and carry lineage (``source_vintage``,
``loaded_at``). ``incoming`` is a stamped snapshot with one row per key, already cleared of
series that failed the key check. Writing the result is left to the table store, which switches
to the new version only after it is complete.

Outcome per key:

==========================  ===========  ===========  ===========
key is                      append       truncate     upsert
==========================  ===========  ===========  ===========
only in the snapshot        inserted     inserted     inserted
in both                     old row      new row      new row
only in the table           kept         removed      kept
==========================  ===========  ===========  ===========
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["series_code", "dates"]
COLUMNS = ["series_code", "dates", "cpi", "source_vintage", "loaded_at"]
TARGET_DDL = "series_code STRING, dates STRING, cpi DOUBLE, source_vintage STRING, loaded_at TIMESTAMP_NTZ"
METHODS = ("append", "trunc", "inc")


def new_keys(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose key is not in the table (a left anti join)."""
    return incoming.join(current.select(*KEY), KEY, "left_anti")


def load_append(current: DataFrame, incoming: DataFrame, failing: DataFrame | None = None) -> DataFrame:
    """Insert only unseen keys; existing rows keep value and lineage."""
    return current.select(*COLUMNS).unionByName(new_keys(current, incoming).select(*COLUMNS))


def load_truncate(current: DataFrame, incoming: DataFrame, failing: DataFrame | None = None) -> DataFrame:
    """The table becomes the snapshot; only series in ``failing`` keep their previous rows."""
    out = incoming.select(*COLUMNS)
    if failing is not None:
        kept = current.join(failing.select("series_code").distinct(), "series_code", "left_semi")
        out = out.unionByName(kept.select(*COLUMNS))
    return out


def load_upsert(current: DataFrame, incoming: DataFrame, failing: DataFrame | None = None) -> DataFrame:
    """Insert new keys and overwrite every matched key's value and lineage; other keys stay."""
    return current.join(incoming.select(*KEY), KEY, "left_anti").select(*COLUMNS).unionByName(incoming.select(*COLUMNS))


def changed_rows(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows with a new key or another value than the table has (null differs from a number, equals
    null). Upserting only these leaves unchanged keys with their old lineage."""
    held = current.select(*KEY, F.struct("cpi").alias("_held"))
    return incoming.join(held, KEY, "left").where("_held is null or not (_held.cpi <=> cpi)").select(*incoming.columns)


def load_upsert_changed(current: DataFrame, incoming: DataFrame, failing: DataFrame | None = None) -> DataFrame:
    """Upsert that restamps only new or revised keys."""
    return load_upsert(current, changed_rows(current, incoming))


LOADERS: dict[str, Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame]] = {
    "append": load_append,
    "trunc": load_truncate,
    "inc": load_upsert,
}


def check_method(method: object) -> str:
    """Method names are exact: 'append', 'trunc' or 'inc'; anything else raises before any work."""
    if not isinstance(method, str) or method not in LOADERS:
        raise ValueError(f"unknown load method {method!r}; expected one of {', '.join(METHODS)}")
    return method


def stale_values(table: DataFrame, release: DataFrame) -> DataFrame:
    """Keys in both whose table value differs from the release value (null differs from a number)."""
    t = table.select(*KEY, F.col("cpi").alias("table_cpi"), F.col("source_vintage").alias("table_vintage"))
    r = release.select(*KEY, F.col("cpi").alias("release_cpi"))
    j = t.join(r, KEY)
    return j.where(~F.col("table_cpi").eqNullSafe(F.col("release_cpi"))).select(
        *KEY, "table_cpi", "release_cpi", "table_vintage"
    )


# Replay of a pull log ------------------------------------------------------------------------------

REPLAY_COLUMNS = [*COLUMNS, "last_pull_id"]
REPLAY_DDL = TARGET_DDL + ", last_pull_id BIGINT"


def judge_pulls(pulls: DataFrame, checks: DataFrame) -> DataFrame:
    """Tag resolved pulls (with ``release_date``) as applied or rejected with a reason.

    Reasons, first match wins: 'unknown_method' (not exactly append, trunc or inc),
    'before_first_release', 'key_check_failed' (the series' snapshot in that release fails).
    """
    fail = checks.where(~F.col("passed")).select("series_code", "release_date", F.lit(True).alias("_failed"))
    j = pulls.join(fail, ["series_code", "release_date"], "left")
    reason = (
        F.when(F.col("method").isNull() | ~F.col("method").isin(*METHODS), "unknown_method")
        .when(F.col("release_date").isNull(), "before_first_release")
        .when(F.col("_failed"), "key_check_failed")
    )
    return j.withColumn("reason", reason).drop("_failed").withColumn(
        "status", F.when(F.col("reason").isNull(), "applied").otherwise("rejected")
    )


def apply_pulls(state: DataFrame, pulls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply a batch of pulls to a keyed table as if one by one in (run_at, pull_id) order.

    ``pulls``: applied pulls with ``pull_id, series_code, run_at, method, release_date``.
    ``snapshots``: passing snapshot lines ``series_code, release_date, dates, cpi`` (one per key).

    Each pull touches only its own series, so the order matters only within a series, and the
    final row of a key has a closed form. Let T be the series' last 'trunc' in the batch. The
    writer of key k is the last 'inc' after T whose snapshot has k; else T if its snapshot has k;
    else (no T) the row already in the table; else the first 'append' after T that has k. Keys of a
    truncated series that none of these write disappear. Only T, the last 'inc' and the first
    'append' per (series, release) can win, so at most two pulls per release and series are joined
    to snapshot lines, however long the log is; the winner per key is one grouped ``max_by``.
    """
    order = F.struct(F.col("run_at"), F.col("pull_id"))
    pulls = pulls.withColumn("_ord", order)
    last_trunc = pulls.where(F.col("method") == "trunc").groupBy("series_code").agg(F.max("_ord").alias("_t_ord"))
    after = pulls.join(last_trunc, "series_code", "left").where(
        F.col("_t_ord").isNull() | (F.col("_ord") >= F.col("_t_ord"))
    )
    role_rank = F.when(F.col("method") == "inc", 3).when(F.col("method") == "trunc", 2).otherwise(0)
    candidates = after.groupBy("series_code", "release_date", "method").agg(
        F.max("_ord").alias("_max"), F.min("_ord").alias("_min")
    ).select(
        "series_code",
        "release_date",
        "method",
        F.when(F.col("method") == "append", F.col("_min")).otherwise(F.col("_max")).alias("_ord"),
    )
    # Time since a fixed moment, without a zone: a clock change must not reorder the pulls.
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    run_order = F.col("_ord.run_at").cast("timestamp_ntz") - start
    written = candidates.join(snapshots, ["series_code", "release_date"]).select(
        "series_code",
        "dates",
        "cpi",
        F.date_format("release_date", "yyyy-MM-dd").alias("source_vintage"),
        F.col("_ord.run_at").alias("loaded_at"),
        F.col("_ord.pull_id").alias("last_pull_id"),
        role_rank.alias("_rank"),
        F.when(F.col("method") == "append", -run_order).otherwise(run_order).alias("_t1"),
        F.when(F.col("method") == "append", -F.col("_ord.pull_id")).otherwise(F.col("_ord.pull_id")).alias("_t2"),
    )
    kept_state = state.join(last_trunc, "series_code", "left_anti").select(
        *REPLAY_COLUMNS, F.lit(1).alias("_rank"), (start - start).alias("_t1"), F.lit(0).cast("long").alias("_t2")
    )
    rows = written.unionByName(kept_state)
    best = rows.groupBy("series_code", "dates").agg(
        F.max_by(F.struct(*[F.col(c) for c in REPLAY_COLUMNS[2:]]), F.struct("_rank", "_t1", "_t2")).alias("_w")
    )
    return best.select("series_code", "dates", *[F.col(f"_w.{c}").alias(c) for c in REPLAY_COLUMNS[2:]])
