"""Mixing, sharding, fingerprints, archives, licences and quality on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordkit.llm.licenses import CUES, TEMPLATES, LicenseMatcher, license_statements
from recordkit.llm.mixing import mix_sources, source_targets
from recordkit.llm.queries import document_fingerprints
from recordkit.llm.resampling import decision_level, kth_highest, resample_by_quality
from recordkit.llm.sharding import communication_matrix, draw_hypergeometric, uniform_shards
from recordkit.llm.simhash import close_fingerprints, count_close, edit_probe, fingerprint, likeness
from recordkit.llm.storage import shared_folder
from recordkit.llm.warc import chunks_of, read_chunks, read_records, write_archives

DOCS = "doc_id long, text string, source string, size string"


# --- mixing


def _levelled(sizes: list[int], weights: list[float], most: int) -> list[float]:
    """Share the total by weight again and again, fixing what exceeds its cap."""
    fixed: dict[int, float] = {}
    while True:
        left, open_ = sum(sizes) - sum(fixed.values()), [i for i in range(len(sizes)) if i not in fixed]
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = [i for i in open_ if share[i] > most * sizes[i]]
        if not over:
            return [fixed.get(i, share.get(i)) for i in range(len(sizes))]
        fixed |= {i: float(most * sizes[i]) for i in over}


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 1000, 10, 0, 500], [5], [900, 1, 1, 1, 1, 1, 1]])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, (5, 2, 1), 3).collect()}
    want = _levelled(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(want)


def test_mixture_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 9), ("a", "b", None)[i % 7 % 3], "x") for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS))
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(totals) == 3 and all(abs(r.taken - r.target) <= 9 for r in totals)
    assert sum(r.target for r in totals) == pytest.approx(sum(i % 9 for i in range(3000)))
    assert mixed.where("times > 3 or times < 0").isEmpty()
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(spark.createDataFrame(rows, DOCS)).collect()))


def test_mixture_of_odd_rows(spark):
    rows = [(1, None, "a", "x"), (None, "", "b", "x"), (2, "one\x0btwo three", "c", "x"), (2, "one\x0btwo three", "c", "x")]
    found = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.source, r["size"]) for r in found) == [("a", 0), ("b", 0), ("c", 2), ("c", 2)]
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_wordless_documents_keep_the_limit(spark):
    rows = [(i, "" if i % 2 else "w w", "small", "x") for i in range(200)] + [(i, "w " * 50, "large", "x") for i in range(200, 300)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), weights=(1, 5), max_repeats=3)
    assert mixed.agg(F.max("times")).first()[0] == 3


# --- sharding


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    drawn = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert np.mean(drawn) == pytest.approx(6, abs=0.05)
    assert np.var(drawn) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    assert draw_hypergeometric(rng, 5, 0, 3) == 3 and draw_hypergeometric(rng, 0, 5, 3) == 0
    assert abs(draw_hypergeometric(rng, 10**10, 10**10, 10**9) - 5 * 10**8) < 10**6


def test_matrix_has_the_given_sums():
    matrix = np.array(communication_matrix([50, 0, 7, 93], [40, 60, 50], 3))
    assert matrix.sum(axis=1).tolist() == [50, 0, 7, 93] and matrix.sum(axis=0).tolist() == [40, 60, 50]
    assert (matrix >= 0).all()


def test_shards_are_equal_and_gapless(spark):
    rows = [(i if i % 10 else None, "same", None, "x") for i in range(1003)]
    found = uniform_shards(spark.createDataFrame(rows, DOCS).repartition(5), shards=4).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    assert uniform_shards(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_of_many_partitions_are_sorted_in_parts(spark):
    rows = [(i, "same", None, "x") for i in range(2000)]
    sharded = uniform_shards(spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("old")).repartition(150), shards=2)
    found = sharded.collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(2)}
    assert slots == {0: list(range(1000)), 1: list(range(1000))}
    # Neighbours come from anywhere: the order is not that of the input.
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(2000))[0, 1]) < 0.1


def test_every_place_is_equally_likely(spark):
    table = spark.createDataFrame([(i,) for i in range(6)], "n int").coalesce(1)
    placed = Counter()
    for seed in range(12):
        placed.update((r.n, r.shard) for r in uniform_shards(table, shards=2, seed=seed).collect())
    assert all(2 <= placed[n, shard] <= 10 for n in range(6) for shard in range(2))


# --- fingerprints


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(n))
    rows = [(i * 3, text(300), None, "x") for i in range(40)]
    found = {r.doc_id: r for r in edit_probe(spark.createDataFrame(rows, DOCS)).withColumns({
        "edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")), "next": likeness(F.col("fingerprint"), F.col("next_fingerprint")),
    }).collect()}
    for (i, own, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        quarter = len(own) // 4
        assert found[i].edited_text == own[: len(own) - quarter] + after[:quarter]
    assert np.mean([r.edited for r in found.values()]) > np.mean([r.next for r in found.values()]) + 0.15


def test_fingerprints_of_odd_rows(spark):
    rows = [(2, None, None, "x"), (1, "a b", None, "x"), (1, "a b", None, "x"), (None, "🙂🙂🙂🙂 c", None, "x"), (5, "a  B", None, "x")]
    found = edit_probe(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 6), (1, 3), (1, 3), (2, 0), (5, 4)]
    assert len({r.fingerprint for r in found if r.doc_id in (1, 5)}) == 1
    assert next(r.fingerprint for r in found if r.doc_id == 2) == 0
    assert edit_probe(spark.createDataFrame([], DOCS)).count() == 0


def test_votes_of_a_long_text(spark):
    texts = spark.createDataFrame([("x y z " * 70_000,), ("x y z " * 2,)], "text string")
    hashes = [spark.sql(f"select xxhash64({a}) h").first().h for a in ("'x','y','z'", "'y','z','x'", "'z','x','y'")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert texts.select(fingerprint(F.col("text")).alias("f")).first().f == (want - (1 << 64) if want >> 63 else want)


def test_close_fingerprints_equal_brute_force(spark):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for v in values]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_fingerprints(spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert Counter(tuple(r) for r in found) == Counter(want)


def test_close_documents_are_counted(spark, tmp_path):
    values = spark.createDataFrame([(0,), (0,), (7,), (15,), (1 << 40,), (-1,)], "fingerprint long")
    assert sorted((r.fingerprint, r.n_close) for r in count_close(values).collect()) == [(-1, 0), (0, 3), (0, 3), (7, 3), (15, 1), (1 << 40, 2)]
    rows = [(1, "one two three four", None, "x"), (2, "ONE two three  four", None, "x"), (3, "quite another text", None, "x")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.n_close for r in document_fingerprints(spark, str(tmp_path)).collect()} == {1: 1, 2: 1, 3: 0}


# --- archives


def test_archives_round_trip(spark):
    mark = "\r\n\r\nWARC/1.1\r\n"
    big = "".join(chr(0x61 + i % 26) for i in range(5000))
    pages = [(3, "u\r\nx", big, 0), (1, None, big, 0), (2, "u", None, 0), (4, "u", "", 0), (5, "u", f"a{mark}b{mark}", 0), (6, "u", "é", 0), (6, "u", "é", 0), (None, "u", "z", 0)]
    path = shared_folder(spark)
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, record string"), path, chunk=700)
    chunks = read_chunks(spark, path)
    assert chunks.agg(F.max(F.length("chunk"))).first()[0] <= 700
    found = sorted(read_records(chunks).collect(), key=lambda r: (r.page_id or 0, r.record_type))
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == Counter((i, len((h or "").encode()), digest(h)) for i, _, h, _ in pages)
    assert [(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"] == [(3, 1), (4, 2), (6, 6)]


def test_no_archives_from_no_pages(spark):
    path = shared_folder(spark)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_records(read_chunks(spark, path)).count() == 0


def test_chunks_keep_the_payload():
    payload = b"\r\n\r\nWARC/1.1\r\n" * 5 + b"x" * 100
    assert b"".join(chunks_of(payload, 40)) == payload and list(chunks_of(b"", 9)) == [b""]


# --- licences


def test_licence_wording_and_differences(spark):
    rows = [
        (1, "Intro text. Licensed under the\nApache License, Version 2.0. More.", None, "x"),
        (2, "Redistribution and use in source or binary forms, with or without modification, are permitted provided that the following conditions are met: x", None, "x"),
        (3, "My driving license expired last week and nobody told me.", None, "x"), (4, None, None, "x"), (5, "", None, "x"),
    ]
    found = {r.doc_id: r for r in license_statements(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r.license for i, r in found.items()} == {1: "Apache-2.0", 2: "BSD-3-Clause"}
    assert found[1].missing == found[1].added == [] and rows[0][1][found[1].start : found[1].end].startswith("Licensed")
    assert (found[2].missing, found[2].added) == (["and"], ["or"])


def test_licence_after_text_without_a_full_stop(spark):
    notice = "Released under the MIT License."
    before = ["# My tool and what it is for\n", "| one | two | three |\n", "Buy it now!!\n***\n", "- first\n- second\n\n", "many words " * 50 + "\n", "// "]
    rows = [(i, f"{text}{notice}\nand so on", None, "x") for i, text in enumerate(before)]
    found = license_statements(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.license, rows[r.doc_id][1][r.start : r.end]) for r in found} == {i: ("MIT", notice) for i in range(len(rows))}


def test_licence_names_are_told_apart(spark):
    texts = {
        "Released under the BSD License.": None,
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0-only",
        "Distributed under the terms of the GPLv2+": "GPL-2.0-or-later",
        "SPDX-License-Identifier: MIT": "MIT",
    }
    rows = [(i, text, None, "x") for i, text in enumerate(texts)]
    found = [(r.doc_id, r.license) for r in license_statements(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(found) == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_licence_that_saves_most_bytes_wins(spark):
    # Both notices name the same thing and allow changes; only the wording around the name tells them apart.
    templates = [
        ("Red-1.0", "Everyone may copy and share this work freely under the {Colour License} as long as credit is given"),
        ("Blue-1.0", "Nobody shall sell or rent these files to others under the {Colour License} unless a fee is paid"),
    ]
    rows = [(1, f"Intro. {templates[0][1]}.", None, "x"), (2, f"Intro. {templates[1][1]}.", None, "x")]
    docs = spark.createDataFrame([(i, re.sub("[{}]", "", text), *rest) for i, text, *rest in rows], DOCS)
    found = license_statements(docs, templates, most_changed=1.0).collect()
    assert {r.doc_id: r.license for r in found} == {1: "Red-1.0", 2: "Blue-1.0"}
    ranked = LicenseMatcher(templates, CUES, 1.0).rank("nobody shall sell or rent these files to others")
    assert [licence.name for *_, licence in ranked] == ["Blue-1.0", "Red-1.0"] and ranked[0][0] > ranked[1][0]


def test_short_and_negated_licence_statements(spark):
    texts = {
        "License: MIT": "MIT",
        "License: Apache-2.0": "Apache-2.0",
        "a driving license mit photo": None,
        "This is not licensed under the MIT License.": None,
        "It isn't released under the MIT License.": None,
        "This is not a toy. Released under the MIT License.": "MIT",
    }
    rows = [(i, text, None, "x") for i, text in enumerate(texts)]
    found = [(r.doc_id, r.license) for r in license_statements(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(found) == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_licences_in_long_repeated_and_no_texts(spark):
    notice, long = "Released under the MIT License.", "plain words " * 200_000
    rows = [(1, f"{long}{notice} {long}", None, "x"), (2, notice, None, "x"), (2, notice, None, "x"), (3, "license " * 20_000 + notice, None, "x")]
    found = license_statements(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "MIT"), (2, "MIT"), (3, "MIT")]
    assert license_statements(spark.createDataFrame([], DOCS)).count() == 0


def test_every_licence_name_has_a_cue():
    assert all(re.search(CUES, re.search("{(.*?)}", text)[1]) for _, text in TEMPLATES)


# --- quality


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    good = lambda: " ".join(rng.choices(["the", "river", "runs", "slowly", "past", "green", "hills", "today"], k=60))
    bad = lambda: " ".join(rng.choices(["BUY!!", "$$$", "CLICK", "w1n", "###", "free%%%"], k=60))
    rows = [(i, bad() if i % 5 == 0 else good(), None, "x") for i in range(400)] + [(900, None, None, "x"), (901, "", None, "x")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in resample_by_quality(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert len(kept) == len(rows) and kept[900] and kept[901]
    assert np.mean([kept[i] == (i % 5 > 0) for i in range(150, 400)]) >= 0.98
    everything = resample_by_quality(spark.createDataFrame(rows, DOCS), labels.limit(0))
    assert everything.where("not kept").isEmpty()
    assert resample_by_quality(spark.createDataFrame([], DOCS), labels).count() == 0


def test_samples_follow_the_weights(spark):
    rng = random.Random(9)
    words = ["river", "hills", "green", "today", "BUY!!", "$$$", "CLICK", "w1n"]
    rows = [(i, " ".join(rng.choices(words, weights=[i + 1] * 4 + [12 - i] * 4, k=80)), None, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    labels = spark.createDataFrame([(i, int(i > 5)) for i in range(12)], "doc_id long, quality int")
    samples = [{r.doc_id: r for r in resample_by_quality(docs, labels, keep=4, temperature=0.3, seed=seed).collect()} for seed in range(15)]
    assert all(sum(r.kept for r in sample.values()) == 4 for sample in samples)
    assert len({frozenset(i for i, r in sample.items() if r.kept) for sample in samples}) > 5

    # Brute force: draw four one after the other, each in proportion to exp(weight / temperature).
    chances = np.exp(np.array([samples[0][i].weight for i in range(12)]) / 0.3)
    draws = np.random.default_rng(1)
    drawn = Counter(i for _ in range(4000) for i in draws.choice(12, 4, replace=False, p=chances / chances.sum()))
    for i in range(12):
        want = drawn[i] / 4000
        assert abs(np.mean([sample[i].kept for sample in samples]) - want) < 4 * np.sqrt(want * (1 - want) / 15) + 0.02


def test_kth_highest(spark):
    values = [float(i * 37 % 101) for i in range(500)] + [float("inf")]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 250, 501):
        assert kth_highest(table, "v", k, enough=20) == sorted(values, reverse=True)[k - 1]


def test_decision_level():
    assert 2 < decision_level(np.array([1.0, 2.0, 3.0, 4.0]), np.array([False, False, True, True])) < 3
    assert decision_level(np.array([1.0]), np.array([True])) == -np.inf
