"""A plain-Python model of the index release jobs, applied one pull at a time.

It follows the written rules directly (no Spark), so the Spark jobs can be compared with it on
small inputs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq

_DEC = re.compile(r"[+-]?\d+(\.\d+)?")


def _strip(s):
    return None if s is None else s.strip()


def cpi_of(text):
    t = _strip(text)
    return float(t) if t is not None and _DEC.fullmatch(t) else None


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class Model:
    def __init__(self, data_dir):
        self.releases = sorted(r["release_date"] for r in read(data_dir, "index_releases"))
        self.published = {r["release_date"]: r["published_at"] for r in read(data_dir, "index_releases")}
        self.lines = [
            (r["series_code"], r["release_date"], _strip(r["period"]), cpi_of(r["value_text"]))
            for r in read(data_dir, "index_vintages")
        ]
        self.pulls = read(data_dir, "snapshot_pulls")
        groups = defaultdict(list)
        for s, rel, d, v in self.lines:
            groups[(s, rel)].append((d, v))
        self.checks = {}
        for k, lines in groups.items():
            by_key = defaultdict(list)
            for d, v in lines:
                by_key[d].append(v)
            conflicting = sum(1 for vs in by_key.values() if len(set(vs)) > 1)
            blank = sum(1 for d, _ in lines if d == "")
            self.checks[k] = dict(
                line_count=len(lines),
                repeated_keys=sum(1 for vs in by_key.values() if len(vs) > 1),
                conflicting_keys=conflicting,
                blank_keys=blank,
                passed=conflicting == 0 and blank == 0,
            )
        self.groups = groups

    def passes(self, series, rel):
        c = self.checks.get((series, rel))
        return c is None or c["passed"]

    def as_of(self, day):
        ok = [r for r in self.releases if r <= day]
        return ok[-1] if ok else None

    def snapshot(self, rel):
        """{series: {dates: cpi}} of passing series, exact repeats once."""
        out = defaultdict(dict)
        for (s, r), lines in self.groups.items():
            if r == rel and self.passes(s, r):
                for d, v in lines:
                    out[s][d] = v
        return out

    def initialize(self, pull=date(2024, 1, 15), at=datetime(2024, 1, 15)):
        rel = self.as_of(pull)
        return {(s, d): (v, rel.isoformat(), at) for s, kv in self.snapshot(rel).items() for d, v in kv.items()}

    def load(self, table, method, pull=date(2025, 2, 15), at=datetime(2025, 2, 15), only_changed=False):
        rel = self.as_of(pull)
        snap = self.snapshot(rel)
        label = rel.isoformat()
        failing = {s for (s, r), c in self.checks.items() if r == rel and not c["passed"]}
        t = dict(table)
        if method == "trunc":
            t = {k: v for k, v in t.items() if k[0] in failing}
        for s, kv in snap.items():
            for d, v in kv.items():
                k = (s, d)
                if method == "append":
                    if k not in t:
                        t[k] = (v, label, at)
                elif only_changed and k in t and t[k][0] == v:
                    continue
                else:
                    t[k] = (v, label, at)
        return t

    def replay(self):
        t = {}
        methods = {"append", "trunc", "inc"}
        for p in sorted(self.pulls, key=lambda p: (p["run_at"], p["pull_id"])):
            rel = self.as_of(p["pull_date"].date())
            s = p["series_code"]
            if p["method"] not in methods or rel is None or not self.passes(s, rel):
                continue
            snap = self.snapshot(rel).get(s, {})
            label = rel.isoformat()
            if p["method"] == "trunc":
                t = {k: v for k, v in t.items() if k[0] != s}
            for d, v in snap.items():
                if p["method"] == "append" and (s, d) in t:
                    continue
                t[(s, d)] = (v, label, p["run_at"], p["pull_id"])
        return t

    def stream_upsert(self):
        t = {}
        for rel in self.releases:
            for s, kv in self.snapshot(rel).items():
                for d, v in kv.items():
                    t[(s, d)] = (v, rel.isoformat(), self.published[rel])
        return t

    def diff(self, old_rel, new_rel):
        bad = {s for (s, r), c in self.checks.items() if r in (old_rel, new_rel) and not c["passed"]}
        o, n = self.snapshot(old_rel), self.snapshot(new_rel)
        out = {}
        for s in (set(o) | set(n)) - bad:
            ok, nk = o.get(s, {}), n.get(s, {})
            for d in set(ok) | set(nk):
                if d not in ok:
                    st = "new"
                elif d not in nk:
                    st = "dropped"
                else:
                    st = "unchanged" if ok[d] == nk[d] else "revised"
                out[(s, d)] = (st, ok.get(d), nk.get(d))
        return out

    def diff_consecutive(self):
        out = {}
        for a, b in zip(self.releases, self.releases[1:]):
            series = {s for (s, r) in self.groups if r in (a, b)}
            for s in series:
                if not (self.passes(s, a) and self.passes(s, b)):
                    continue
                d = self.diff(a, b)
                counts = {"new": 0, "revised": 0, "unchanged": 0, "dropped": 0}
                for (ss, _), (st, _, _) in d.items():
                    if ss == s:
                        counts[st] += 1
                out[(s, b)] = (a, counts["new"], counts["revised"], counts["unchanged"], counts["dropped"])
        return out
