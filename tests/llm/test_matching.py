"""Near-duplicates, components, benchmark leaks and neighbours against brute force."""

import itertools
import math
import random

import numpy as np

from tripcast.llm import decontaminate
from tripcast.llm.components import connected_components
from tripcast.llm.decontaminate import find_leaks, question_and_answer, words
from tripcast.llm.near_duplicates import near_duplicates
from tripcast.llm.neighbours import hilbert_keys, nearest_neighbours
from tests.llm.rows import ODD, SCHEMA, documents, prose


def grams(text):
    w = (text or "").split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_links_and_classes_equal_all_pairs(spark):
    texts = list(ODD)
    for seed in range(12):
        base = prose(100 + seed, 120).split()
        for k in range(25):  # a family of copies with up to three words changed
            copy, draw = list(base), random.Random(seed * 100 + k)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(120)] = "other"
            texts.append(" ".join(copy))
    sets, group, links = [grams(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: (group[k], links[k]) for k in range(len(texts))}


def test_no_documents_no_classes(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}, 201: 200}


def test_leaks_are_found_in_long_texts_and_nothing_else(spark):
    items = [" ".join([prose(k, 12).capitalize() + ".", f"Zork{k} " + prose(50 + k, 9) + f" quib{k} flim{k}."]) for k in range(30)]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    half = items[3][: len(items[3]) // 3]
    texts = [*ODD, prose(7, 5000) + " " + items[4].upper() + " " + prose(8, 5000), items[5], half, items[6] + "\n" + items[7]]
    docs = documents(spark, texts)
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    n = len(ODD)
    assert got == {(n, 4), (n + 1, 5), (n + 3, 6), (n + 3, 7)}
    assert find_leaks(docs.limit(0), bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_equal_plain_ranking_however_items_and_texts_are_cut(spark, monkeypatch):
    items = [f"{prose(k, 14)}. {prose(50 + k, 8)} zork{k % 9}." for k in range(40)]
    texts = [" ".join(prose(900 + 40 * d + k, 25) + " " + items[(7 * d + k) % 40] for k in range(d)) for d in range(12)]
    bench, docs = spark.createDataFrame([*enumerate(items)], "item_id long, text string"), documents(spark, texts)

    held = [words(t) for t in items]
    mean, span = np.mean([len(w) for w in held]), max(map(len, held))

    def weight(word, item):
        df, tf = sum(word in w for w in held), item.count(word)
        return math.log(1 + (40 - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(item) / mean))

    def runs(tokens):
        return {tuple(tokens[k:k + 3]) for k in range(len(tokens) - 2)}

    want = {}
    for d, text in enumerate(texts):
        tokens = words(text)
        for at in range(0, len(tokens), span):
            passage = tokens[at:at + 2 * span]
            for i, item in enumerate(held):
                score = sum(weight(w, item) for w in set(item) & set(passage)) / sum(weight(w, item) for w in set(item))
                parts = [runs(p) for p in question_and_answer(items[i])]
                if score >= 0.6 and all(len(p & runs(passage)) >= 0.5 * len(p) for p in parts):
                    want[d, i] = max(score, want.get((d, i), 0))
    assert len(want) > 60
    for index_bytes, cells in ((decontaminate.INDEX_BYTES, decontaminate.CELLS), (2000, 30)):
        monkeypatch.setattr(decontaminate, "INDEX_BYTES", index_bytes)
        monkeypatch.setattr(decontaminate, "CELLS", cells)
        got = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, bench).collect()}
        assert got.keys() == want.keys() and np.allclose([got[k] for k in want], list(want.values()))


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_neighbours_equal_a_full_scan(spark):
    draw = np.random.default_rng(3)
    x = draw.standard_normal((600, 16)).astype(np.float32).tolist()
    x[50] = x[7] = x[8] = x[9]  # ties
    for k in range(300, 330):
        x[k] = x[100]  # more equal vectors than are asked for, queries among them
    x[1], x[2], x[3], x[4], x[5] = None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 3
    rows = [(k, v, 0.5, "a") for k, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double, rank string")
    ids = np.array([k for k in range(600) if k not in (1, 2, 3, 4, 5)])
    y = np.array([x[k] for k in ids], float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    want = {}
    for k in range(0, 600, 50):
        score = np.round(y @ y[ids == k][0], 9)
        score[ids == k] = -2
        want[k] = ids[np.lexsort((ids, -score))[:5]].tolist()
    got = {}
    for r in sorted(nearest_neighbours(table, recall=1.0).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    same = sum(len(set(got[k]) & set(want[k])) for k in want)
    assert set(got) == set(want) and same >= 0.95 * 5 * len(want)
    assert got[50] == want[50] and got[300] == want[300]
    assert nearest_neighbours(table.limit(0)).count() == 0
    assert nearest_neighbours(table.filter("vec_id in (0, 10, 2)")).select("vec_id").collect() == [(10,)]


def test_every_vector_length_is_searched(spark):
    draw = np.random.default_rng(8)
    rows = [(k, draw.normal(size=(3, 16, 1)[k % 3]).tolist()) for k in range(60)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10, k=2, recall=1.0).collect()
    held = dict(rows)
    for q in range(0, 60, 10):
        near = sorted((-np.dot(held[q], v) / np.linalg.norm(held[q]) / np.linalg.norm(v), k) for k, v in rows if k != q and len(v) == len(held[q]))[:2]
        mine = sorted((r["rank"], r.score) for r in got if r.query_id == q)
        assert np.allclose([s for _, s in mine], [-s for s, _ in near])
