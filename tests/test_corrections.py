"""Counts after corrections equal a full count over the latest version of every file."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from recordkit.operators.clean import COMPLAINT_REQUIRED
from recordkit.sources import TableStore
from recordkit.streaming import corrections


def _content(rng):
    """A made-up file: some ids and years are missing, some records have a field too few."""
    records = [(rng.choice(["", "7", "8"]), rng.choice(["2020", "2021.0", "n/a", ""])) for _ in range(rng.randrange(6))]
    place = {name: i for i, name in enumerate(COMPLAINT_REQUIRED)}
    lines = [",".join(COMPLAINT_REQUIRED)]
    for number, year in records:
        fields = ["x"] * len(COMPLAINT_REQUIRED)
        fields[place["full_complaint_id"]], fields[place["complaint_year_number"]] = number, year
        lines.append(",".join(fields))
    return "\n".join([*lines, "short,record"]), records


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_counts_equal_a_recount(spark, tmp_path, monkeypatch, files_per_batch):
    rng, latest = random.Random(3), {}
    store, landing = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "landing")
    follow = lambda: corrections.follow_deliveries(spark, landing, store, str(tmp_path / "progress"), files_per_batch)
    for delivery, ids in enumerate([range(12), [3, 3, 5, 20], [], [3, 4, 20]], 1):
        rows = []
        for i in ids:
            text, records = _content(rng)
            rows.append((i, 10 * delivery + len(rows), text))
            latest[i] = records
        rows += rows[:2]  # delivered twice
        spark.createDataFrame(rows, corrections.DELIVERY).repartition(2).write.mode("append").parquet(landing)
        if delivery == 2:  # stopped after the ledger is written
            with monkeypatch.context() as stopped:
                stopped.setattr(TableStore, "replace", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division"):
                    follow()
        found = {r.complaint_year: (r.row_count, r.complaint_count) for r in follow().collect()}
        rows_, ids_ = Counter(), Counter()
        for number, year in (r for records in latest.values() for r in records):
            year = float(year) if year[:2] == "20" else None
            rows_[year] += 1
            ids_[year] += number != ""
        assert found == {year: (n, ids_[year]) for year, n in rows_.items()}
