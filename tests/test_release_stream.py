"""Releases of many files are applied whole, in order and once, also after a stop."""

from __future__ import annotations

from collections import defaultdict

import pytest

from recordkit.plans.index import ingest_release_files
from recordkit.sources import TableStore
from recordkit.streaming import releases


def _walk(lines, dates):
    """The log and the final values, release after release."""
    table, log = {}, []
    for day in dates:
        series = defaultdict(lambda: defaultdict(set))
        for r in lines:
            if r.release_date == day:
                series[r.series_code][r.dates or ""].add(r.cpi)
        failed = {s for s, keys in series.items() if "" in keys or any(len(v) > 1 for v in keys.values())}
        now = {(s, m): next(iter(v)) for s, keys in series.items() if s not in failed for m, v in keys.items()}
        same = [k for k in now if k in table and table[k][0] == now[k]]
        log.append((day, len(failed), len(now.keys() - table.keys()), len(now.keys() & table.keys()) - len(same), len(same)))
        table |= {k: (v, day.isoformat()) for k, v in now.items()}
    return log, table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_and_table_after_a_stop(spark, request, tmp_path, monkeypatch, folder):
    data_dir, root = request.getfixturevalue(folder), str(tmp_path / "store")
    catalog = {r.file_name: r.release_date for r in spark.read.parquet(f"{data_dir}/index_releases.parquet").collect()}
    files = [catalog[r.file_name] for r in spark.read.parquet(f"{data_dir}/index_release_files.parquet").select("file_name").collect() if r.file_name in catalog]
    lines = ingest_release_files(spark, data_dir, str(tmp_path / "lines")).collect()
    log, table = _walk(lines, sorted(set(files)))

    # The third release stops after its log row is written and before the table changes.
    upsert, calls = releases.IndexTables.upsert, []

    def stop(self, *args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        upsert(self, *args)

    with monkeypatch.context() as stopped:
        stopped.setattr(releases.IndexTables, "upsert", stop)
        with pytest.raises(Exception, match="stopped"):
            releases.release_load_log(spark, data_dir, root)
    for _ in range(2):  # the second run finds nothing new
        found = releases.release_load_log(spark, data_dir, root).orderBy("release_date").collect()
        assert [(r.release_date, r.failed_series, r.new_months, r.revised_months, r.unchanged_months) for r in found] == log
        assert [r.file_count for r in found] == [files.count(r.release_date) for r in found]
        stored = releases.IndexTables(TableStore(spark, root)).read(releases.TABLE).collect()
        assert {(r.series_code, r.dates): (r.cpi, r.source_vintage) for r in stored} == table
        assert len(stored) == len(table) == sum(r.new_months for r in found)
