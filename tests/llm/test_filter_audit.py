"""Filter interactions, read file by file, against filters applied one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from recordkit.llm.filter_audit import compare_orders, count_marks

DOCS = "doc_id long, text string, lang string, marks string, n string"
LABELS = "doc_id long, quality int, toxic int, part string"


def _fails(rows):
    """Per row the letters of the filters that it fails."""
    first, out = {}, []
    for i, text, lang in rows:
        key = (i is None, i, lang or "")
        first[text or ""] = min(first.get(text or "", key), key)
    for i, text, lang in rows:
        text, fails = text or "", ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails += "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        # One row of the smallest id is the original.
        own = first[text] == (i is None, i, lang or "")
        first[text] = None if own else first[text]
        out.append(fails + "E" * (not own))
    return out


def _audit(rows, labels):
    known = [x for x in labels if x[0] is not None]
    fails, good, toxic = _fails(rows), {i for i, q, _ in known if q == 1}, {i for i, _, t in known if t == 1}
    table, totals = {}, {}
    for order in permutations("ABCDE"):
        for part in {r[2] or "" for r in rows}:
            left = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
            everyone = list(left)
            for step, letter in enumerate(order):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                totals[part, letter] = totals.get((part, letter), 0) + len(gone)
                table[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(letter in f for _, f in everyone) - len(gone), sum(f == letter for _, f in everyone),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
    return {(*key, *counts, totals[key[0], key[1][key[2] - 1]]) for key, counts in table.items()}


def _rows(seed, n):
    """Made-up texts: few or many words, repeats, capitals, markup, and copies that come in any order."""
    rng = random.Random(seed)
    texts = [None, "", "Ünï cödé\x85text\x1c " * 40]
    for _ in range(n // 3):
        words = [rng.choice(["w", "W", "é", "WORD"]) + str(rng.randrange(rng.choice([50, 5000]))) for _ in range(rng.choice([5, 99, 100, 150]))]
        texts.append(rng.choice([" ", "\n\t "]).join(words) + rng.choice(["", "", "#", " a|b"]))
    return [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in rng.sample(range(10 * n), n)]


@pytest.mark.parametrize("files_per_batch", [1, 3, 100])
def test_counts_equal_filters_applied_in_turn(spark, tmp_path, files_per_batch):
    rows = _rows(7, 120) + [(None, "no id", "en"), (None, "", "en")]
    labels = [(i, i % 3 % 2, i % 5 % 2) for i, _, _ in rows if i is not None and i % 2] + [(None, 1, 1), (rows[0][0], None, None)]
    folder, source = tmp_path / "audit", str(tmp_path / "docs")
    spark.createDataFrame([], DOCS).write.parquet(source)
    table = spark.createDataFrame([(*x, "x") for x in labels], LABELS)

    def counted():
        stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        return count_marks(stream, table, str(folder), state_keys=10)

    assert compare_orders(counted()).count() == 0
    for part in (rows[:70], rows[70:]):  # later files are added to what is there
        spark.createDataFrame([(*r, "x", "x") for r in part], DOCS).repartition(3).write.mode("append").parquet(source)
        found = counted()
    assert {tuple(r) for r in compare_orders(found).collect()} == _audit(rows, labels)
    assert sorted(counted().collect()) == sorted(found.collect())
