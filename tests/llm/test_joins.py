"""Similar texts and near-equal vectors against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np

from intakeflow.llm.set_join import similar_texts
from intakeflow.llm.vector_links import linked_vectors

from .texts import ODD, WORD, documents, lowered, prose

VECTORS = "vec_id long, embedding array<double>, label int"


def joined(ids, linked):
    up = {i: i for i in ids}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in linked:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def edited(words, share, seed):
    rng = random.Random(seed)
    return " ".join(w if rng.random() > share else f"e{rng.randint(0, 10**9)}" for w in words)


def test_similar_texts_equal_all_pairs(spark):
    base, passage = prose(1, 120), " ".join(prose(2, 60))
    texts = [edited(base, share / 400, share) for share in range(40)]
    texts += [f"{passage} {' '.join(prose(100 + i, 90))}" for i in range(45)]
    texts += [" ".join(prose(3, n)) for n in (1, 2, 3, 4, 4, 5, 6, 7, 8, 8)] + ["Same Text here", "same text HERE"] + ODD + ODD
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in range(a) if sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = joined(sets, links)
    got = {r.id: r for r in similar_texts(documents(spark, texts), most=16).collect()}
    assert {i: (r.n_shingles, r.component) for i, r in got.items()} == {i: (len(sets[i]), want[i]) for i in sets}
    assert similar_texts(documents(spark, [])).count() == 0


def test_linked_vectors_find_what_all_pairs_find(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    points = [c + rng.normal(size=32) * rng.uniform(0, 0.12) for c in centres for _ in range(8)]
    rows = [(i, [float(v) for v in np.float32(p)], int(i % 3 == 0)) for i, p in enumerate(points)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(50)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, rows[0][1], None)]
    got = {r.id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"),
                                          most=16).collect()}
    sound = [(i, np.float64(np.float32(v)), lab) for i, v, lab in rows if i < 2000]
    ids, labels = np.array([r[0] for r in sound]), np.array([r[2] for r in sound])
    x = np.array([r[1] for r in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    want = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    assert len(got) == len(rows)
    assert all(got[i].n_links <= n for i, n in want.items())
    assert sum(got[i].n_links for i in want) >= 0.95 * sum(want.values())
    assert [got[i].n_links for i in (2000, 2001, 2002, 2003, 2004, 2005, 2006, 2007, 3000, 3001)] == [0] * 6 + [1, 1, 0, 0]
    assert got[1049].component == 0 and got[2007].component == 2006


def test_vectors_of_two_lengths_without_or_with_repeated_ids(spark):
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for n in (2, 8, 40):
        for c in range(60):
            near = rng.normal(size=n)
            for i in range(3):
                rows.append((len(rows), [float(v) for v in near * (i + 1)], n * 100 + c))
                want[len(rows) - 1] = (2, len(rows) - 1 - i)
    got = {r.id: (r.n_links, r.component) for r in linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == want
    odd = [(None, [1.0, 2.0], 1), (None, [2.0, 4.0], 1), (7, [3.0, 6.0], 1), (7, [-1.0, 1.0], 1), (None, [-2.0, -2.0], 1), (7, None, 1)]
    got = [tuple(r) for r in linked_vectors(spark.createDataFrame(odd, VECTORS)).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 7), (None, 2, 7), (7, 2, 7), (7, 0, 7), (None, 0, None), (7, 0, 7)], key=str)
    assert linked_vectors(spark.createDataFrame([], VECTORS)).count() == 0
