"""Ranked search against scoring every pair, and clusters against plain integer arithmetic."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripcast.llm import bitplane_clusters, ranked_search
from tests.llm.rows import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    """Every document scored for every item, one pair after the other."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, words = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * total // words
            score = 0
            for t in terms(text):
                df = sum(t in other for _, other in held)
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) if c[t] else 0
            if score:
                scores.append((-score, i is None, i, score))
        out += [(item, r + 1, i, s) for r, (_, _, i, s) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k])]
    return sorted(out)


def test_best_documents_are_those_of_all_pairs(spark, monkeypatch):
    texts = [*ODD, "Élan VITAL_7 über-élan", "İstanbul élan 7", *[prose(k % 25, 5 + k % 40) for k in range(120)]]
    items = [(1, prose(3, 30)), (2, "élan élan vital 7"), (3, None), (4, "qq zz"), (5, prose(9, 60) + " word"), (None, "WORD")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items + items[:1]], "item_id long, text string, score string")
    want = ranked(list(enumerate(texts)), items[:-1], 20)
    for entries in (ranked_search.BLOCK_ENTRIES, 40):
        monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
        got = ranked_search.best_documents(documents(spark, texts).repartition(5), table).collect()
        assert sorted(tuple(r) for r in got if r.item_id is not None) == want
    assert {r.doc_id for r in got if r.item_id is None} == {3}


def test_long_texts_are_counted_in_stretches(monkeypatch):
    text = " ".join(f"w{k % 7}" for k in range(5000)).encode()
    index = ranked_search.ItemIndex([b"w1 w2 w2"])
    whole = index.counted(text)
    monkeypatch.setattr(ranked_search, "STRETCH", 10)
    assert index.counted(text) == whole and whole[0] == 5000


def test_nothing_to_search(spark):
    docs = documents(spark, ["one two", None])
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.best_documents(docs, items).collect()] == [0]
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def clustered(rows, k, rounds):
    """Plain integer k-means: id -> (cluster, distance), inertias and centroids."""
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((apart(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    inertia = Counter()
    for d, n in assign():
        inertia[n] += d
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, inertia[n], sum(inertia.values()), names[n]) for (i, _), (d, n) in zip(kept, assign())), key=str)


SCHEMA = "vec_id long, embedding array<float>, id string, cluster string"


def test_clusters_are_exact(spark):
    draw = np.random.default_rng(5)
    rows = [(k, (draw.normal(k % 5, 0.7, 64) * (1 if k % 11 else -9)).astype(np.float32).tolist()) for k in range(150)]
    rows += [(150, None), (151, [1.0] * 63), (152, [1.0] * 63 + [None]), (153, [float("nan")] * 64), (154, [float("inf")] * 64),
             (155, [0.0] * 64), (None, rows[3][1]), (7, rows[7][1]), (7, rows[8][1]), (156, rows[1][1])]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    assert sorted(map(tuple, bitplane_clusters.cluster_vectors(table.repartition(4)).collect()), key=str) == clustered(rows, 8, 10)
    assert sorted(map(tuple, bitplane_clusters.cluster_vectors(table.limit(3)).collect()), key=str) == clustered(rows[:3], 8, 10)
    assert bitplane_clusters.cluster_vectors(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        bitplane_clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "x", "y")], SCHEMA))


def test_dot_products_from_bit_planes():
    draw = random.Random(1)
    x, y = (np.array([[draw.randint(-2 ** 20, 2 ** 20) for _ in range(64)] for _ in range(n)]) for n in (9, 4))
    assert (bitplane_clusters.dots(bitplane_clusters.pack(x, 22), bitplane_clusters.pack(y, 22)) == x @ y.T).all()
    assert (bitplane_clusters.squares(bitplane_clusters.pack(x, 22)) == (x * x).sum(axis=1)).all()
    assert (bitplane_clusters.sums(bitplane_clusters.pack(x, 22)) == x.sum(axis=0)).all()
