"""URL rules, shards and the source mix."""

import random
from collections import Counter

import pytest

from tripcast.llm import mixing, sharding, url_filter
from tests.llm.rows import ODD, SCHEMA, documents, prose

RULES = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "shop.org", "/es/"), url_filter.Rule("block", "shop.org", "/en/1"),
         url_filter.Rule("allow", "shop.org", "/en/12"), url_filter.Rule("block", "com", "/de/")]
URLS = {
    "https://www.SHOP.org/es/a?x": ("shop.org/es/", "block"), "https://shop.org/en/17": ("shop.org/en/1", "block"),
    "https://shop.org/en/123#t": ("shop.org/en/12", "allow"), "http://myshop.org/es/": ("org/", "allow"), "http://shop.org": (None, "keep"),
    "http://a.com/DE/": (None, "keep"), "http://a.com/de/x": ("com/de/", "block"), "shop.org/es/": (None, "keep"), "": (None, "keep"), None: (None, "keep"),
}


def test_most_specific_rule_decides(spark):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate([*URLS, None])], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES, default="keep").collect()}
    assert got == dict(enumerate([*URLS.values(), (None, "keep")]))
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_trie_agrees_with_trying_every_rule():
    draw = random.Random(4)
    part = lambda: draw.choice(["a", "b", "ab"])
    rules = {(".".join(part() for _ in range(draw.randint(1, 3))), "/" + "/".join(part() for _ in range(draw.randint(0, 3)))) for _ in range(40)}
    trie = url_filter.RuleTrie(url_filter.Rule("block", h, p) for h, p in rules)
    for _ in range(500):
        host, path = ".".join(part() for _ in range(3)), "/" + "/".join(part() for _ in range(3))
        fitting = [(h.count("."), len(p), h + p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (trie.match(host, path) or (None,))[0] == max(fitting, default=(0, 0, None))[2]


def test_shards_are_even_and_move_little():
    names = [f"s{k}" for k in range(10)]
    table = sharding.fill_table(names, 1009)
    assert set(Counter(table).values()) <= {100, 101}
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 0.25 * 1009
    with pytest.raises(ValueError):
        sharding.fill_table(["a", "a"], 7)


def test_every_row_gets_one_shard(spark):
    docs = documents(spark, ODD).withColumnRenamed("id", "shard")
    placed = sharding.assign_shards(docs.unionByName(docs), ["a", "b", "c"], size=101)
    assert placed.count() == 2 * len(ODD) and set(placed.columns) == set(docs.columns)
    assert placed.select("doc_id", "shard").distinct().count() == len(ODD)
    assert sharding.assign_shards(docs.limit(0), ["a"], size=11).count() == 0


def filled(sizes: dict, weights, most: float) -> dict:
    """Targets by clamping and sharing again, one round after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_its_targets(spark):
    sources = ["hot"] * 12 + ["a", "b", None, "c"]
    docs = documents(spark, [*ODD[:4], *[prose(k, 5 + k * 7 % 60) for k in range(400)]], sources)
    rows = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert len(rows) == docs.count() and targets == pytest.approx(filled(sizes, (5, 2, 1), 3))
    assert all(abs(taken[s] - targets[s]) <= 10 for s in targets)
    assert sorted(mixing.mix_sources(docs).collect()) == sorted(rows)


def test_mix_takes_a_document_that_brings_it_nearer(spark):
    rows = mixing.mix_sources(documents(spark, [prose(1, 100), prose(2, 100)], ["a", "b"]), weights=(2, 5)).collect()
    assert [(round(r.target), r.taken, r.copies) for r in sorted(rows)] == [(57, 100, 1), (143, 100, 1)]
    assert mixing.mix_sources(documents(spark, ["a b"])).columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixing.mix_sources(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]
