"""Lines that a proposed catalog dates differently, against every line dated one by one."""

from __future__ import annotations

from recordkit.plans import index
from recordkit.sources import read_csv_files, read_table


def test_lines_that_change_their_release(spark, sf001):
    files = read_csv_files(read_table(spark, sf001, "index_release_files"), ["date", "cpi"]).where("rejected is null").collect()
    catalogs = {}
    for name, table in (("current", "index_releases"), ("draft", "index_catalog_draft"), ("redraft", "index_catalog_redraft")):
        catalogs[name] = {}
        for r in read_table(spark, sf001, table).orderBy("release_date").collect():
            catalogs[name][r.file_name] = r.release_date
    want = set()
    for r in files:
        for name in ("draft", "redraft"):
            old, new = catalogs["current"].get(r.file_name), catalogs[name].get(r.file_name)
            if old != new:
                status = "gained" if old is None else "lost" if new is None else "changed"
                want.add((name, r.file_id, r.record_number, r.series_code, (r.date or "").strip() or None, old, new, status))
    found = [tuple(r) for r in index.catalog_switch(spark, sf001).collect()]
    assert set(found) == want and len(found) == len(want) > 0
    assert {r[-1] for r in found} == {"changed", "gained", "lost"}
