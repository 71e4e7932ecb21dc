"""Index release jobs against a plain-Python model that applies pulls and releases one at a time."""

from __future__ import annotations

from datetime import date

import pytest
from index_model import Model

from recordkit.plans import index


def _table(df, extra=()):
    return {(r.series_code, r.dates): (r.cpi, r.source_vintage, r.loaded_at, *[r[e] for e in extra]) for r in df.collect()}


@pytest.fixture(scope="module")
def model(odd):
    return Model(odd)


@pytest.mark.parametrize(
    "job,method,only_changed",
    [
        (index.load_append, "append", False),
        (index.load_truncate, "trunc", False),
        (index.load_upsert, "inc", False),
        (index.load_upsert_changed_only, "inc", True),
        (index.load_by_method, "inc", False),
    ],
)
def test_loads(spark, odd, model, job, method, only_changed):
    assert _table(job(spark, odd)) == model.load(model.initialize(), method, only_changed=only_changed)


def test_initialize(spark, odd, model):
    rows = index.initialize(spark, odd).collect()
    expected = model.initialize()
    for t in index.TARGETS:
        got = {(r.series_code, r.dates): (r.cpi, r.source_vintage, r.loaded_at) for r in rows if r.table_name == t}
        assert got == expected


def test_replay_pull_log(spark, odd, model):
    assert _table(index.replay_pull_log(spark, odd), ["last_pull_id"]) == model.replay()


def test_replay_resumes_after_recorded_pulls(spark, odd, model, tmp_path):
    from recordkit.sources import TableStore

    store = TableStore(spark, str(tmp_path / "replay"))
    first = _table(index.replay_pull_log(spark, odd, store=store), ["last_pull_id"])
    again = _table(index.replay_pull_log(spark, odd, store=store), ["last_pull_id"])
    assert first == again == model.replay()
    assert store.read("index_pull_log").count() == len(model.pulls)


def test_release_stream_batch_equivalent(spark, odd, model):
    assert _table(index.release_stream_final(spark, odd)) == model.stream_upsert()


def test_vintage_diff(spark, odd, model):
    got = {(r.series_code, r.dates): (r.status, r.old_cpi, r.new_cpi) for r in index.vintage_diff_releases(spark, odd).collect()}
    assert got == model.diff(date(2024, 1, 1), date(2025, 2, 1))


def test_vintage_diff_consecutive(spark, odd, model):
    got = {
        (r.series_code, r.new_release): (r.old_release, r.new_count, r.revised_count, r.unchanged_count, r.dropped_count)
        for r in index.vintage_diff_consecutive(spark, odd).collect()
    }
    assert got == model.diff_consecutive()


def test_compare_and_stale(spark, odd, model):
    init = model.initialize()
    tables = {"index_append": model.load(init, "append"), "index_trunc": model.load(init, "trunc"),
              "index_inc": model.load(init, "inc")}
    rows = index.compare_load_methods(spark, odd).collect()
    for r in rows:
        series = sorted(k[1] for k in tables[r.table_name] if k[0] == r.series_code)
        assert r.series_rows == len(series)
        assert r.dates == series[-r.tail_rank]
        assert (r.cpi, r.source_vintage) == tables[r.table_name][(r.series_code, r.dates)][:2]
    stale = {(r.series_code, r.dates) for r in index.append_stale_values(spark, odd).collect()}
    release = model.snapshot(date(2025, 2, 1))
    expected = {k for k, v in tables["index_append"].items() if k[1] in release.get(k[0], {}) and release[k[0]][k[1]] != v[0]}
    assert stale == expected


def test_new_keys(spark, odd, model):
    init = model.initialize()
    release = model.snapshot(date(2025, 2, 1))
    expected = {(s, d): v for s, kv in release.items() for d, v in kv.items() if (s, d) not in init}
    got = {(r.series_code, r.dates): r.cpi for r in index.new_keys_candidates(spark, odd).collect()}
    assert got == expected


def test_table_ordered_positions(spark, odd, model):
    rows = index.table_ordered(spark, odd).collect()
    keys = sorted(model.initialize())
    assert sorted((r.position, r.series_code, r.dates) for r in rows) == [(i, *k) for i, k in enumerate(keys)]


def test_unknown_method_and_early_pull(spark, odd):
    for bad in ("INC", "upsert", " trunc", None):
        with pytest.raises(ValueError):
            index.load_by_method(spark, odd, method=bad)
    with pytest.raises(ValueError):
        index.load_by_method(spark, odd, method="inc", pull_date="2023-12-31")


def test_failing_series_are_reported(spark, data_root, tmp_path):
    from recordkit.plans.index import IndexLoader, IndexSource
    from recordkit.sources import TableStore

    sf = f"{data_root}/sf0.1"
    model = Model(sf)
    loader = IndexLoader(IndexSource.from_dir(spark, sf), TableStore(spark, str(tmp_path / "store")))
    loader.initialize(targets=("index_trunc",))
    report = loader.load("index_trunc", "trunc", "2025-02-15", index.UPDATE_LOAD_TIME)
    failing = {s for (s, r), c in model.checks.items() if r == date(2025, 2, 1) and not c["passed"]}
    assert {r.series_code for r in report.failing_series.collect()} == failing
    logged = {(r.method, r.vintage, r.series_code) for r in loader.flush_reports().collect()}
    assert {("trunc", "2025-02-01", s) for s in failing} <= logged
    assert _table(loader.store.read("index_trunc")) == model.load(model.initialize(), "trunc")


def test_repeated_and_older_pulls_last_load_wins(spark, odd, model, tmp_path):
    from recordkit.plans.index import IndexLoader, IndexSource
    from recordkit.sources import TableStore

    loader = IndexLoader(IndexSource.from_dir(spark, odd), TableStore(spark, str(tmp_path / "store")))
    loader.initialize(targets=("index_inc",))
    state = model.initialize()
    steps = [("inc", date(2025, 2, 15)), ("inc", date(2025, 2, 15)), ("inc", date(2024, 7, 15)),
             ("append", date(2025, 5, 20)), ("trunc", date(2024, 4, 1))]
    for i, (method, pull) in enumerate(steps):
        at = index.UPDATE_LOAD_TIME.replace(minute=i)
        loader.load("index_inc", method, pull.isoformat(), at)
        state = model.load(state, method, pull=pull, at=at)
        assert _table(loader.store.read("index_inc")) == state


def test_loads_write_only_what_changes(spark, odd, tmp_path):
    """One series is revised in a made-up release; the files of all other partitions stay."""
    from pyspark.sql import functions as F

    from recordkit.plans.index import IndexLoader, IndexSource
    from recordkit.sources import TableStore

    rows = [(f"S{s}", date(2024, 1, 1), f"2023:{m:02d}", str(s + m)) for s in range(20) for m in range(1, 13)]
    rows += [("S7", date(2024, 2, 1), f"2023:{m:02d}", str(7 + m if m < 12 else 99)) for m in range(1, 13)] + [("S7", date(2024, 2, 1), "2024:01", "5")]
    rows += [("S7", date(2024, 3, 1), f"2023:{m:02d}", str(7 + m if m < 12 else 99)) for m in range(1, 13)]
    lines = spark.createDataFrame(rows, "series_code string, release_date date, period string, value_text string")
    releases = spark.createDataFrame([(date(2024, m, 1),) for m in (1, 2, 3)], "release_date date")
    files = lambda store, t: {(r.part, r.f) for r in store.read(t).select("part", F.col("_metadata.file_path").alias("f")).distinct().collect()}

    loader = IndexLoader(IndexSource(spark, lines, releases), TableStore(spark, str(tmp_path)))
    loader.initialize("2024-01-01", targets=("index_append", "index_inc", "index_trunc"))
    own = loader.store.read("index_inc").where("series_code = 'S7'").first().part
    for table, method, only_changed in (("index_append", "append", False), ("index_inc", "inc", False), ("index_trunc", "inc", True)):
        before = files(loader.store, table)
        loader.load(table, method, "2024-02-01", index.UPDATE_LOAD_TIME, only_changed=only_changed)
        after = files(loader.store, table)
        assert {f for f in before if f[0] != own} == {f for f in after if f[0] != own}
        assert (before < after) if method == "append" else before != after
        values = {(r.series_code, r.dates): (r.cpi, r.source_vintage) for r in loader.read(table).collect()}
        assert len(values) == 241 and values["S7", "2024:01"] == (5.0, "2024-02-01")
        assert values["S7", "2023:12"] == ((19.0, "2024-01-01") if method == "append" else (99.0, "2024-02-01"))
        assert values["S7", "2023:01"][1] == ("2024-02-01" if method == "inc" and not only_changed else "2024-01-01")
    # Nothing is new in the third release.
    before = files(loader.store, "index_trunc")
    loader.load("index_trunc", "inc", "2024-03-01", only_changed=True)
    assert files(loader.store, "index_trunc") == before


def test_load_goes_on_with_tables_of_an_earlier_run(spark, odd, model, tmp_path):
    first = _table(index.load_by_method(spark, odd, "append", "2024-07-15", index.UPDATE_LOAD_TIME, str(tmp_path)))
    assert first == model.load(model.initialize(), "append", pull=date(2024, 7, 15), at=index.UPDATE_LOAD_TIME)
    again = _table(index.load_by_method(spark, odd, "append", "2025-02-15", index.UPDATE_LOAD_TIME, str(tmp_path)))
    assert again == model.load(first, "append", pull=date(2025, 2, 15), at=index.UPDATE_LOAD_TIME)
