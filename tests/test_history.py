"""The stored history of index values: any release can be rebuilt, however the history was taken."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from recordkit.operators.history import ValueHistory, snapshot_at, value_intervals
from recordkit.sources import TableStore

DATES = [date(2024, m, 1) for m in range(1, 8)]


def _releases(seed):
    """Made-up releases: months appear, change, vanish and come back; the fifth release is empty."""
    rng, out = random.Random(seed), {}
    for day in DATES:
        out[day] = {} if day == DATES[4] else {
            (f"S{s}", f"2023:{m:02d}"): rng.choice([1.0, 1.0, 2.0, None]) for s in range(3) for m in range(1, 13) if rng.random() < 0.8
        }
    return out


def _frame(spark, snapshots):
    rows = [(s, day, m, v) for day, keys in snapshots.items() for (s, m), v in keys.items()]
    return spark.createDataFrame(rows, "series_code string, release_date date, dates string, cpi double")


def _intervals(snapshots):
    """Walks from release to release."""
    found, open_ = [], {}
    for i, day in enumerate(DATES):
        now = snapshots.get(day, {})
        for key in [k for k, (v, _) in open_.items() if k not in now or now[k] != v]:
            value, first = open_.pop(key)
            found.append((*key, value, first, DATES[i - 1]))
        for key, value in now.items():
            open_.setdefault(key, (value, day))
    return found + [(*key, value, first, DATES[-1]) for key, (value, first) in open_.items()]


@pytest.mark.parametrize("past", [1, 4, 5, 7])
def test_history_taken_at_once_and_release_by_release(spark, tmp_path, past):
    snapshots = _releases(past)
    lines, catalog = _frame(spark, snapshots), spark.createDataFrame([(d,) for d in DATES], "release_date date")
    want = sorted(map(str, _intervals(snapshots)))
    assert sorted(str(tuple(r)) for r in value_intervals(lines, catalog).collect()) == want

    early = F.col("release_date") <= F.lit(DATES[past - 1])
    ValueHistory(TableStore(spark, str(tmp_path))).start(lines.where(early), catalog.where(early))
    for day in DATES[past:]:
        history = ValueHistory(TableStore(spark, str(tmp_path)))
        history.add(day, lines.where(F.col("release_date") == F.lit(day)))
    history = ValueHistory(TableStore(spark, str(tmp_path)))
    stored = history.read()
    assert sorted(str(tuple(r)[:5]) for r in stored.collect()) == want
    assert stored.where(F.col("is_current") != (F.col("last_release") == F.lit(DATES[-1]))).isEmpty()
    for day, keys in snapshots.items():
        assert {(r.series_code, r.dates): r.cpi for r in snapshot_at(stored, day).collect()} == keys
    with pytest.raises(ValueError, match="does not follow"):
        history.add(DATES[-1], lines)


def test_release_taken_again_after_a_stop(spark, tmp_path, monkeypatch):
    """The run stops after writing the ended intervals and before the switch."""
    snapshots = _releases(9)
    lines, catalog = _frame(spark, snapshots), spark.createDataFrame([(d,) for d in DATES], "release_date date")
    early = F.col("release_date") < F.lit(DATES[-1])
    history = ValueHistory(TableStore(spark, str(tmp_path)))
    history.start(lines.where(early), catalog.where(early))
    before = sorted(map(str, history.read().collect()))
    last = lines.where(F.col("release_date") == F.lit(DATES[-1]))
    with monkeypatch.context() as stopped:
        stopped.setattr(ValueHistory, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.add(DATES[-1], last)
    assert sorted(map(str, history.read().collect())) == before
    history.add(DATES[-1], last)
    assert sorted(str(tuple(r)[:5]) for r in history.read().collect()) == sorted(map(str, _intervals(snapshots)))
