"""Quality, toxicity, personal data and language-model scores."""

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from tripcast.llm import language_model, quality, sanitise, toxicity
from tests.llm.rows import ODD, SCHEMA, documents, prose


def test_junk_is_left_out(spark):
    good = [prose(k, 60) for k in range(200)]
    junk = [" ".join(w + "!!" for w in prose(500 + k, 60).upper().split()) for k in range(40)]
    docs = documents(spark, [*good, *junk, None, "", " "])
    marked = spark.createDataFrame([(k,) for k in range(0, 200, 3)] + [(None,)], "doc_id long")
    assert sorted(r.doc_id for r in quality.resample(docs, marked).collect()) == list(range(200))
    kept = quality.keep_resampled(docs, marked, keep=50)
    assert kept.count() == 50 and kept.columns == docs.columns
    assert quality.resample(docs, marked.limit(0)).count() == 0 and quality.resample(docs.limit(0), marked).count() == 0


def test_kth_largest_with_ties(spark):
    values = [random.Random(1).choice([-3.5, 0.25, 1e-9]) if k % 2 else k * 1.37 % 7 for k in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 77, 300, 500):
        bound = quality.kth_largest(df, "v", k, bins=7)
        assert sum(v >= bound for v in values) >= k > sum(v > bound for v in values) or sum(v >= bound for v in values) == k


def test_toxic_words_are_learnt_without_clean_labels(spark):
    draw = random.Random(6)
    bad = ["vile", "rotten", "nasty"]  # made up for the test
    toxic = [draw.random() < 0.2 for _ in range(800)]
    texts = [prose(k, 40) + (f" {draw.choice(bad)} {prose(k + 900, 5)}" if t else "") for k, t in enumerate(toxic)]
    docs = documents(spark, [*texts, None, "", prose(1, 30_000)])
    labels = spark.createDataFrame([(k, int(t), 1) for k, t in enumerate(toxic)] + [(None, 1, 1), (5000, None, 1)], "doc_id long, toxic int, score int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 803 and all(got[k].held_out == (zlib.crc32(str(k).encode()) % 4 == 2) for k in got)
    out = [k for k in range(800) if got[k].held_out]
    assert np.mean([got[k].predicted == toxic[k] for k in out]) > 0.97
    assert got[800].score == got[801].score < 0.3 and got[802].predicted == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_repeated_ids_do_not_multiply_examples(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda examples, prior: (seen.append(examples.count()), ({}, 0.0))[1])
    docs = spark.createDataFrame([(k % 5, f"text {k}") for k in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 2)) for k in range(5)] * 3, "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 300 and 0 < seen[0] <= 10


# Made-up personal data.
FORMS = "é a@b.c.d, x@y 10.0.0.255 1.2.3.256 4111 1111 1111 1111 4111-1111-1111-1112 +1 (555) 010-0199 +12 3"


def test_forms_of_personal_data(spark):
    docs = documents(spark, [*ODD, FORMS])
    rows = {r.doc_id: r for r in sanitise.find_personal_data(docs).collect()}
    r = rows[len(ODD)]
    at = FORMS.index
    want = [f"email:{at('a@')}:{at('a@') + 7}", f"ip:{at('10.0')}:{at('10.0') + 10}", f"card:{at('4111 ')}:{at('4111 ') + 19}"]
    assert r.spans.split(",")[:2] == want[:2] and (r.n_email, r.n_ip) == (1, 1)
    assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
    assert rows[0].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert sanitise.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, spans", [
    ("4111 1111 1111 1111", [(0, 2, 19)]), ("4111 1111 1111 1112", []), ("+1 (555) 010-0199", [(0, 3, 17)]), ("+12 3", []),
    ("a@b.cc_d@e.ff", [(0, 0, 6), (6, 0, 13)]), ("a@@b.c d@e..f\tg@h.i.", [(14, 0, 19)]), ("1.2.3.4.5", [(0, 1, 7)]), ("999.1.1.1", []),
])
def test_base_spans(text, spans):
    assert sanitise.base_spans(text) == spans


def test_base_spans_equal_the_plain_patterns():
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice("ab1_.@- ") for _ in range(draw.randint(1, 40)))
        spans = sanitise.base_spans(text)
        assert [(a, b) for a, k, b in spans if k == 0] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        text = "".join(draw.choice("12..") for _ in range(40))
        plain = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        assert [(a, b) for a, k, b in sanitise.base_spans(text) if k == 1] == plain


def test_long_runs_take_no_longer_than_their_length():
    n, started = 1_000_000, time.process_time()
    for text in ("1" * n, "a@" + "b" * n, "b" * n + "@", "1." * n, "+1" + "(" * n, "a@" * n, "@" + "a.b_" * n):
        assert sanitise.base_spans(text) == [] or text.startswith(("1.", "@"))
    assert time.process_time() - started < 60


def test_rows_of_one_id_keep_their_own_spans(spark):
    # Made-up names and addresses; all documents but the filler have the same id, or none.
    texts = [f"{prose(k, 30)} ask quillon at q7@mail.example {prose(60 + k, 30)}" for k in range(6)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(7, "met quillon"), (7, "a@b.cc and then quillon"), (None, "so quillon left"), (7, None)]
    docs = spark.createDataFrame(rows + [(k, prose(k, 60)) for k in range(200, 500)], "doc_id long, text string")
    found = sanitise.find_personal_data(docs)
    assert found.count() == len(rows) + 300
    clean = {r.text for r in sanitise.redact(docs, found).filter("doc_id = 7 or doc_id is null").collect()}
    named = {" ".join(w for w in (t or "").replace("[email holder]", "").split()) for t in clean}
    assert named == {"met", "[email] and then", "so left", ""} and None in clean


def test_a_term_that_gives_an_address_away(spark):
    # The name and the address are made up. The name stands by the address in differing texts, and once alone.
    texts = [f"{prose(k, 30)} ask quillon at q7@mail.example {prose(60 + k, 30)}" for k in range(6)]
    texts += [prose(200 + k, 60) for k in range(300)] + ["met quillon again"] + ["one zanzibar text by z1@mail.example"] * 9
    docs = documents(spark, texts)
    found = sanitise.find_personal_data(docs)
    terms = {r.doc_id: [t for t in r.terms] for r in found.filter("terms is not null").collect()}
    assert set(terms) == {0, 1, 2, 3, 4, 5, 306} and terms[306][0].reveals == "email"
    clean = {r.doc_id: r.text for r in sanitise.redact(docs, found).collect()}
    assert clean[306] in ("met [email holder] again", "met  again") and "quillon" not in clean[0] and "[email]" in clean[0]


def test_copies_neither_hide_nor_make_a_revealing_term(spark):
    # Made-up names and addresses. One of the texts about quillon has many copies; tarbell stands in copies of one text only.
    def copies(text, n):
        for k in range(n):
            w = text.split()
            w[random.Random(k).randrange(len(w) // 2 - 3)] = f"edit{k}"
            yield " ".join(w)

    texts = [f"{prose(k, 30)} quillon at q7@mail.example {prose(60 + k, 30)}" for k in range(8)]
    texts += [*copies(texts[0], 60), *[texts[1]] * 20]
    texts += copies(f"{prose(90, 12)} tarbell at t7@mail.example {prose(91, 12)}", 60)
    docs = documents(spark, texts + [prose(200 + k, 60) for k in range(300)])
    found = sanitise.find_personal_data(docs).filter("terms is not null").collect()
    named = {texts[r.doc_id][t.start:t.end] for r in found for t in r.terms}
    assert named == {"quillon"} and {r.doc_id for r in found} == set(range(88))


@pytest.mark.parametrize("frequent, shard_tokens", [(language_model.FREQUENT, language_model.SHARD_TOKENS), (0.01, 3000)])
def test_language_model_equals_its_formula(spark, monkeypatch, frequent, shard_tokens):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)  # at 0.01 most words are rare, as in a large table
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    texts = [*ODD, *[prose(k % 40, 50) + f" rare{k} Rare{k // 2}" for k in range(300)]]
    strength, held = 50.0, lambda k: zlib.crc32(str(k).encode()) % 10 == 0
    tokens = [(t or "").lower().split() + ["<end>"] for t in texts]
    count, pairs = Counter(), Counter()
    for k, w in enumerate(tokens):
        if not held(k):
            count.update(w)
            pairs.update(zip(["<start>", *w], w))
    total, whole = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    before = {**count, "<start>": count["<end>"]}
    got = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts), strength=strength).collect()}
    assert len(got) == len(texts)
    for k, w in enumerate(tokens):
        r, share = got[k], {t: (count[t] + 0.1) / whole for t in set(w)}
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(k), len(w), sum(t in count for t in w), total)
        assert r.base_score == pytest.approx(sum(math.log10(share[t]) for t in w))
        want = sum(math.log10((pairs[v, t] + strength * share[t]) / (before.get(v, 0) + strength)) for v, t in zip(["<start>", *w], w))
        assert r.score == pytest.approx(want, abs=2e-4 * len(w))
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_shard_gets_all_of_a_common_pair(spark):
    texts = spark.createDataFrame([(k, "so it " * 40 + prose(k, 40), k % 10 > 0) for k in range(300)], "id long, text string, trained boolean")
    model, total, _ = language_model._trained(texts, 500.0)
    blocks = texts.mapInPandas(language_model._blocks(model, 8), language_model.BLOCK).filter("kind <> 'text'").toPandas()
    sent = blocks["lengths"].map(lambda b: np.frombuffer(b, np.int32).sum()).groupby(blocks["shard"]).sum()
    assert len(sent) == 8 and sent.max() < 0.1 * total


def test_monotone_list_round_trip(tmp_path):
    draw = np.random.default_rng(2)
    for n, top in ((0, 1), (1, 1), (1000, 1200), (1000, 1 << 40), (3000, 50)):
        values = np.sort(draw.integers(0, top, n))
        with open(tmp_path / "levels", "w+b") as file:
            kept = language_model.MonotoneList(values, file)
            assert kept.values().tolist() == values.tolist()
            wanted = draw.integers(0, top, 500)
            at, same = kept.successor(wanted)
            assert same.tolist() == np.isin(wanted, values).tolist()
            assert at[same].tolist() == np.searchsorted(values, wanted[same]).tolist()
