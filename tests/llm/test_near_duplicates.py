"""Near-duplicate documents and vectors against brute force over small made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_each_group
from recordkit.llm.components import connected_components
from recordkit.llm.embeddings import near_duplicate_vectors
from recordkit.llm.minhash import estimated_similarity, near_duplicates, pack_minima
from recordkit.llm.shingles import shingle_set, words_of

DOCS = "doc_id long, text string, component_id string"


def _smallest_reachable(ids, links):
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def _texts(seed: int) -> dict[int, str]:
    """Made-up texts: originals, copies with one to thirty words changed, and unrelated ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 7)))
    texts = {}
    for _ in range(6):
        base = [word() for _ in range(150)]
        for _ in range(25):
            copy = list(base)
            for at in rng.sample(range(150), rng.randint(0, 12)):
                copy[at] = word()
            texts[len(texts)] = " ".join(copy)
    return texts


def test_groups_equal_brute_force(spark):
    texts = _texts(1)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _smallest_reachable(texts, links)
    rows = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_documents(spark):
    rows = [
        (5, "A b  c", "x"), (3, "a B\tc", "x"), (4, "a b c d", "x"), (7, None, "x"), (8, "", "x"), (9, " \n", "x"),
        (10, "one two three four five six", "x"), (10, "one two three four five six", "x"), (None, "a b c", "x"),
        (11, "É é b c d", "x"), (12, "é é b c d", "x"),
    ]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert by_id[5] == (1, 3, False) and by_id[3] == (1, 3, True) and by_id[4] == (1, 4, True)
    assert by_id[7] == by_id[7][:1] + (7, True) and by_id[8][0] == by_id[9][0] == 0
    assert by_id[10] == (2, 10, True)
    assert by_id[None] == (1, None, True)
    assert by_id[12] == (1, 12, True)  # only A-Z is lower-cased


def test_short_texts_at_the_threshold(spark):
    rows = []
    for i in (241, 634, 725, 872):  # three of four shingles are shared, but few bins of the signatures agree
        words = [f"w{i}x{j}" for j in range(8)]
        rows += [(i, " ".join(words), "x"), (i + 1, " ".join(words[:7]), "x")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i + k: i for i in (241, 634, 725, 872) for k in (0, 1)}


def test_different_texts_of_one_id_are_kept(spark):
    one, two, three = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, one, "x"), (2, one, "x"), (2, two, "x"), (3, two, "y"), (4, three, "x"), (4, three, "x"), (None, one, "x")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one, "x"), (2, two, "x"), (4, three, "x"), (None, one, "x")], key=str)


def test_empty_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_long_text_has_the_same_shingles_in_pieces():
    words = [str(i * i % 9973).encode() for i in range(150_000)]
    assert len(shingle_set(words)) == len({tuple(words[i : i + 5]) for i in range(len(words) - 4)})


def test_estimate_is_near_the_similarity(spark):
    words = [f"w{i}" for i in range(3000)]
    other = words[:2600] + [f"v{i}" for i in range(400)]
    sets = [shingle_set(words_of(" ".join(w).encode())) for w in (words, other)]
    exact = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
    row = spark.createDataFrame([tuple(pack_minima(s).tolist() for s in sets)], "a array<long>, b array<long>")
    assert row.select(estimated_similarity(row.a, row.b)).first()[0] == pytest.approx(exact, abs=0.07)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(8, 60)}}


VECTORS = "vec_id long, embedding array<float>, label int, component string"


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    vectors = [(c + rng.normal(size=16) * rng.uniform(0, 0.3)).astype(np.float32) for c in centres for _ in range(60)]
    vectors += [vectors[3]] * 40
    labels = [i % 2 for i in range(len(vectors))]
    units = np.array(vectors, np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if near[a, b]]
    want = _smallest_reachable(range(len(vectors)), links)
    rows = [(i, v.tolist(), lab, "x") for i, (v, lab) in enumerate(zip(vectors, labels))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (int(near[i].sum()) - 1, want[i]) for i in want}


def test_few_links_in_a_dense_group(spark):
    rng = np.random.default_rng(3)
    units = (np.ones(64) + 0.204 * rng.normal(size=(3000, 64))).astype(np.float32).astype(np.float64)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(units)]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    links = np.argwhere(np.triu(near, 1)).tolist()
    assert len(links) > 100
    want = _smallest_reachable(range(len(rows)), links)
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (int(near[i].sum()) - 1, want[i]) for i in want}


def test_odd_vectors(spark):
    one = [1.0, 0.0]
    rows = [
        (1, one, 1, "x"), (2, [2.0, 0.0], 1, "x"), (3, one, None, "x"), (4, None, 1, "x"), (5, [0.0, 0.0], 1, "x"),
        (6, [1.0, None], 1, "x"), (7, [float("nan"), 1.0], 1, "x"), (8, [float("inf"), 1.0], 1, "x"), (9, [], 1, "x"),
        (None, one, 1, "x"), (11, [1.0, 0.0, 0.0], 1, "x"), (12, one, 2, "x"),
    ]
    found = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(found) == len(rows)
    assert found.pop(2) == (1, 1, False) and found.pop(1) == (1, 1, True) and found.pop(None) == (0, None, True)
    assert all(v == (0, i, True) for i, v in found.items())
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_many_repeated_rows_count_once(spark):
    words = [f"w{i}" for i in range(200)]
    near, far = " ".join(words), " ".join([*words[:198], "x", "y"])
    rows = [(1, near), (2, far)] * 1000 + [(3, "something else entirely in six words")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    counts = {tuple(r)[:-1]: r["count"] for r in found.groupBy("doc_id", "component_id", "kept").count().collect()}
    assert counts == {(1, 1, True): 1000, (2, 1, False): 1000, (3, 3, True): 1}
