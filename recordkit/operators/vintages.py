"""Dated releases of monthly index series: normalization, key checks, as-of choice and diffs.

A release is a full snapshot of every series it carries. Lines are normalized to
``(series_code, release_date, dates, cpi)``: ``dates`` is the trimmed ``YYYY:MM`` period (text
order is time order) and ``cpi`` the value read as a decimal number, null when it is not one.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordkit.functions import DECIMAL_NUMBER, lenient_number, strip_ws
from recordkit.operators.clean import normalize_headers

KEY = ["series_code", "dates"]


def label(c: Column | str) -> Column:
    """A release date as its 'YYYY-MM-DD' label."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def normalize_series(df: DataFrame, key: str = "date", value: str = "cpi") -> DataFrame:
    """A two-column release file (e.g. header ``DATE,CPI``) as ``dates`` (trimmed text) and ``cpi`` (DOUBLE).

    Headers are normalized first (byte-order mark and outer spaces dropped, lower case); all other
    columns are dropped.
    """
    df = normalize_headers(df)
    return df.select(
        strip_ws(F.col(key).cast("string")).alias("dates"),
        lenient_number(F.col(value), DECIMAL_NUMBER).alias("cpi"),
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """``series_code, release_date, dates, cpi`` from raw ``period`` and ``value_text`` lines."""
    return lines.select(
        "series_code",
        "release_date",
        strip_ws(F.col("period")).alias("dates"),
        lenient_number(F.col("value_text"), DECIMAL_NUMBER).alias("cpi"),
    )


def key_check(norm: DataFrame) -> DataFrame:
    """Per (series, release): lines, repeated keys, conflicting keys, blank keys and a pass flag.

    A key is repeated when it is on more than one line and conflicting when its lines carry two or
    more different values (null is a value). Exact repeats alone pass: they load once. Each level is
    a partial-then-final aggregate on a finer key, so one large series is still spread out.
    """
    per_value = norm.groupBy("series_code", "release_date", "dates", "cpi").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy("series_code", "release_date", "dates").agg(
        F.sum("_n").alias("_lines"), F.count(F.lit(1)).alias("_values")
    )
    return per_key.groupBy("series_code", "release_date").agg(
        F.sum("_lines").cast("long").alias("line_count"),
        F.count_if(F.col("_lines") > 1).alias("repeated_keys"),
        F.count_if(F.col("_values") > 1).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(F.col("dates") == "", F.col("_lines"))), F.lit(0)).cast("long").alias("blank_keys"),
    ).withColumn("passed", (F.col("conflicting_keys") == 0) & (F.col("blank_keys") == 0))


def failing_series(checks: DataFrame) -> DataFrame:
    """(series_code, release_date) pairs whose snapshot may not be loaded."""
    return checks.where(~F.col("passed")).select("series_code", "release_date")


def passing_snapshots(norm: DataFrame, checks: DataFrame) -> DataFrame:
    """Every release's lines with exact repeats once, failing series left out: one row per key."""
    return norm.dropDuplicates(["series_code", "release_date", "dates", "cpi"]).join(
        failing_series(checks), ["series_code", "release_date"], "left_anti"
    )


def pull_day(value: object) -> date:
    """The calendar day of a pull date given as text, date or datetime (time of day ignored)."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.fromisoformat(str(value).strip()).date()


def release_as_of(releases: DataFrame, pull_date: object) -> date:
    """The latest release on or before the pull's calendar day; fails when none qualifies.

    Only this one aggregated value reaches the driver.
    """
    day = pull_day(pull_date)
    chosen = releases.where(F.col("release_date") <= F.lit(day)).agg(F.max("release_date")).first()[0]
    if chosen is None:
        raise ValueError(f"no release on or before {day.isoformat()}")
    return chosen


def resolve_as_of(df: DataFrame, day: Column, releases: DataFrame) -> DataFrame:
    """Add ``release_date``: the release current on ``day`` for every row (null before the first).

    Each distinct day is given its release first; the rows then join on equal days.
    """
    src = df.withColumn("_day", day)
    days = src.where("_day is not null").select("_day", F.lit(None).cast("date").alias("release_date")).distinct()
    known = days.union(releases.select(F.col("release_date").alias("_day"), "release_date"))
    # One row per calendar day and release, so ordering them in one task is cheap.
    so_far = Window.orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = known.select("_day", F.max("release_date").over(so_far).alias("release_date")).distinct()
    return src.join(current, "_day", "left").drop("_day")


def vintage_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify every key of either snapshot: new, dropped, unchanged (null equals null) or revised."""
    o = old.select(*KEY, F.col("cpi").alias("old_cpi"), F.lit(True).alias("_in_old"))
    n = new.select(*KEY, F.col("cpi").alias("new_cpi"), F.lit(True).alias("_in_new"))
    j = o.join(n, KEY, "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), "new")
        .when(F.col("_in_new").isNull(), "dropped")
        .when(F.col("old_cpi").eqNullSafe(F.col("new_cpi")), "unchanged")
        .otherwise("revised")
    )
    return j.select(*KEY, status.alias("status"), "old_cpi", "new_cpi")


def diff_consecutive(norm: DataFrame, checks: DataFrame, releases: DataFrame) -> DataFrame:
    """Per series and consecutive release pair: counts of new, revised, unchanged, dropped keys.

    Pairs follow the catalog order. A series takes part in a pair when it passes the key check in
    both releases (absent counts as passing) and appears in at least one. Each release's lines
    join the pair in which they are the new side and the pair in which they are the old side, so
    one full outer join on (series, pair, month) classifies all pairs at once.
    """
    w = Window.orderBy("release_date")
    # The catalog has one row per release; its ordering window is small by construction.
    pairs = releases.select(
        F.col("release_date").alias("new_release"), F.lag("release_date").over(w).alias("old_release")
    ).where(F.col("old_release").isNotNull())
    lines = norm.dropDuplicates(["series_code", "release_date", "dates", "cpi"])
    new_side = lines.join(pairs, lines["release_date"] == pairs["new_release"]).select(
        "series_code", "old_release", "new_release", "dates", F.col("cpi").alias("new_cpi"), F.lit(True).alias("_in_new")
    )
    old_side = lines.join(pairs, lines["release_date"] == pairs["old_release"]).select(
        "series_code", "old_release", "new_release", "dates", F.col("cpi").alias("old_cpi"), F.lit(True).alias("_in_old")
    )
    pair_keys = ["series_code", "old_release", "new_release"]
    joined = old_side.join(new_side, [*pair_keys, "dates"], "full_outer")
    fail = failing_series(checks)
    bad_pairs = (
        fail.join(pairs, fail["release_date"] == pairs["new_release"]).select(*pair_keys)
        .unionByName(fail.join(pairs, fail["release_date"] == pairs["old_release"]).select(*pair_keys))
    )
    kept = joined.join(bad_pairs, pair_keys, "left_anti")
    status = (
        F.when(F.col("_in_old").isNull(), "new")
        .when(F.col("_in_new").isNull(), "dropped")
        .when(F.col("old_cpi").eqNullSafe(F.col("new_cpi")), "unchanged")
        .otherwise("revised")
    )
    return kept.groupBy(*pair_keys).agg(
        *[F.count_if(status == s).alias(f"{s}_count") for s in ("new", "revised", "unchanged", "dropped")]
    ).select("series_code", "old_release", "new_release", "new_count", "revised_count", "unchanged_count",
             "dropped_count")


def revision_counts(norm: DataFrame) -> DataFrame:
    """Per series month: releases carrying it, distinct values (null one value), first and last
    release and the value in each (smallest non-null when a release holds several).

    A month's sets hold at most its releases and their values, so they are counted in one pass.
    """
    lines = norm.dropDuplicates(["series_code", "release_date", "dates", "cpi"])
    first_pick = F.struct(F.col("release_date"), F.col("cpi").isNull(), F.col("cpi"))
    last_pick = F.struct(F.col("release_date"), F.col("cpi").isNotNull(), -F.col("cpi"))
    return lines.groupBy(*KEY).agg(
        F.size(F.collect_set("release_date")).alias("releases"),
        (F.size(F.collect_set("cpi")) + F.max(F.col("cpi").isNull().cast("int"))).alias("distinct_values"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.min_by("cpi", first_pick).alias("first_cpi"),
        F.max_by("cpi", last_pick).alias("last_cpi"),
    )


def release_row_counts(lines: DataFrame) -> DataFrame:
    """Per (series, release): lines, distinct non-empty months, first and last non-empty month."""
    dates = strip_ws(F.col("period"))
    present = F.when(dates != "", dates)
    return lines.groupBy("series_code", "release_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(present).alias("distinct_months"),
        F.min(present).alias("first_month"),
        F.max(present).alias("last_month"),
    )


def catalog_check(lines: DataFrame, catalogs: dict[str, DataFrame]) -> DataFrame:
    """Releases of each named catalog that have no lines, and lines whose release it lacks.

    One row per catalog and release found in either: ``status`` is 'ok', 'no_lines' or 'not_in_catalog',
    with the release's lines and distinct series.
    """
    per_series = lines.groupBy("release_date", "series_code").agg(F.count(F.lit(1)).alias("_n"))
    found = per_series.groupBy("release_date").agg(F.sum("_n").alias("line_count"), F.count("series_code").alias("series_count"))
    found = found.withColumn("catalog", F.explode(F.array(*[F.lit(name) for name in catalogs])))
    listed = None
    for name, releases in catalogs.items():
        one = releases.select(F.lit(name).alias("catalog"), "release_date").distinct()
        listed = one if listed is None else listed.union(one)
    both = listed.withColumn("_listed", F.lit(True)).join(found, ["catalog", "release_date"], "full_outer")
    status = F.when(F.col("_listed").isNull(), "not_in_catalog").when(F.col("line_count").isNull(), "no_lines").otherwise("ok")
    return both.select(
        "catalog", "release_date", status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("line_count", "series_count")]
    )


def yearly_change(table: DataFrame) -> DataFrame:
    """Every series month with the value one year earlier and the percent change since.

    ``table`` has one row per (``series_code``, ``dates``). The earlier value is null where that month is
    absent or ``dates`` is no month; the change also where the earlier value is 0.
    """
    month = F.col("dates").rlike("^[0-9]{4}:(0[1-9]|1[0-2])$")
    parts = table.withColumns({
        "_year": F.when(month, F.substring("dates", 1, 4).cast("int")),
        "_month": F.when(month, F.substring("dates", 6, 2)),
    })
    year_before = Window.partitionBy("series_code", "_month").orderBy("_year").rangeBetween(-1, -1)
    base = parts.withColumn("base_cpi", F.when(F.col("_year").isNotNull(), F.first("cpi").over(year_before)))
    change = F.when(F.col("base_cpi") != 0, 100 * (F.col("cpi") - F.col("base_cpi")) / F.col("base_cpi"))
    return base.select("series_code", "dates", "cpi", "base_cpi", change.alias("yearly_change"))
