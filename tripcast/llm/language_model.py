"""Language-model scores from word pairs held in compressed, sharded tries.

The probability of a word depends on the word before it:

    P(w | v) = (pairs(v, w) + strength * P(w)) / (count(v) + strength)

Taken as logarithms, a text's score is a sum in which every pair contributes on
its own, on top of the word frequencies: zero if training never showed it. So
the pairs can be spread over any number of shards. One shuffle brings all pairs
of all documents to their shards; there the training pairs are counted and put
into a trie, which then scores every document's pairs. No part of the model has
to fit on one machine but the frequent words: those above a fixed share of all
tokens, of which there can be at most one over that share. They have short
numbers; all others keep their full hash. Every pair that ends in a rare word
goes to that word's shard, which thus sees each of its tokens once and knows
its frequency. Pairs that make up a large share of all tokens would fill one
shard; a sample shows which they are, they are counted along with the words,
and their share of a text's score is known before the shuffle.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import crc_remainder, id_and_text, saved

# Least share of all tokens that makes a word frequent; at most 2**20 words reach it.
FREQUENT = 2.0 ** -20
# Share of the tokens of a sample of so many texts that makes a word or a pair too common for one shard.
COMMON, SAMPLED_TEXTS = 2.0 ** -12, 4000
# Tokens that one shard holds on average, and tokens read before their blocks are sent off.
SHARD_TOKENS, CHUNK_TOKENS = 3_000_000, 500_000
# Added to every count, so that unseen words keep some probability.
ADDED = 0.1
# Steps per unit of log10 in which the trie keeps its values.
STEPS = 4096
_KNOWN_WORDS = 500_000


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


# No word holds a space.
_START, _END = b" start", b" end"
END = _hash(_END)


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split()


class MonotoneList:
    """A sorted list of integers in Elias-Fano form, in a memory-mapped file.

    The low bits stand side by side in whole bytes; the high bits are a run of
    zeros and ones, a one for each number and a zero for each step of the high
    part.
    """

    def __init__(self, values: np.ndarray, file: BinaryIO):
        top = int(values[-1]) if len(values) else 0
        spare = max((top // max(len(values), 1)).bit_length(), 1)
        self.width = next(w for w in (8, 16, 32, 64) if w >= spare)
        low = values.astype(np.uint64)
        high = (low >> np.uint64(self.width) if self.width < 64 else np.zeros_like(low)).astype(np.int64)
        marks = np.zeros(len(values) + (int(high[-1]) if len(high) else 0) + 2, np.uint8)
        marks[high + np.arange(len(high))] = 1
        self.low = mapped(file, low.astype(f"u{self.width // 8}"))
        self.marks, self.length = mapped(file, np.packbits(marks)), len(marks)

    def starts(self) -> np.ndarray:
        """Number of values whose high part is below h, for every h."""
        zeros = np.flatnonzero(np.unpackbits(self.marks, count=self.length) == 0)
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.marks, count=self.length))
        high = (ones - np.arange(len(ones))).astype(np.uint64)
        return (high << np.uint64(self.width) if self.width < 64 else high) | self.low.astype(np.uint64)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first value not below each wanted one, and whether it equals it."""
        starts = self.starts()
        wanted = wanted.astype(np.uint64)
        high = (wanted >> np.uint64(self.width) if self.width < 64 else np.zeros_like(wanted)).astype(np.int64)
        low = wanted.astype(self.low.dtype)
        a = starts[np.minimum(high, len(starts) - 1)]
        end = starts[np.minimum(high + 1, len(starts) - 1)]
        b = end.copy()
        while len(open_ := np.flatnonzero(a < b)):
            middle = (a[open_] + b[open_]) // 2
            below = self.low[middle] < low[open_]
            a[open_[below]] = middle[below] + 1
            b[open_[~below]] = middle[~below]
        same = a < end
        same[same] = self.low[a[same]] == low[same]
        return a, same


def mapped(file: BinaryIO, values: np.ndarray) -> np.ndarray:
    """``values`` written at the end of ``file`` and mapped from there."""
    if not len(values):
        return values
    at = file.seek(0, 2)
    file.write(np.ascontiguousarray(values).data)
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape)


class PairTrie:
    """First words, each with a pointer to its run of successors, and a value for each pair.

    A successor is kept relative to its first word (rank of that word, then the
    successor), which makes the whole level one rising list.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, values: np.ndarray, base: int, file: BinaryIO):
        """``first`` and ``second`` are sorted by both, without repeats; all numbers are below ``base``."""
        contexts, start = np.unique(first, return_index=True)
        self.base, self.n = base, len(contexts)
        self.contexts = MonotoneList(contexts, file)
        self.pointers = MonotoneList(np.append(start, len(first)), file)
        rank = np.repeat(np.arange(len(contexts)), np.diff(np.append(start, len(first))))
        self.successors = MonotoneList(rank * base + second, file)
        self.codes = mapped(file, np.minimum(np.rint(values * STEPS), 65535).astype(np.uint16))

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Value of each pair, 0 where there is none."""
        out = np.zeros(len(first))
        context, known = self.contexts.successor(first)
        known = np.flatnonzero(known)
        at, same = self.successors.successor(context[known] * self.base + second[known])
        out[known[same]] = self.codes[at[same]] / STEPS
        return out


def _pairs(text: str) -> Iterator[tuple[bytes, bytes]]:
    w = words(text)
    return zip([_START, *w], [*w, _END])


def _count_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs, words (without a first) and all tokens (with neither) that a task sees more than once."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(_pairs(text))
    single: Counter = Counter()
    for (_, second), n in counts.items():
        single[None, second] += n
    rows = [(*pair, n) for c in (counts, single) for pair, n in c.items() if n > 1]
    yield pd.DataFrame([*rows, (None, None, sum(counts.values()))], columns=["first", "second", "n"])


def common_parts(texts: DataFrame) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """Words and pairs with a large share of the tokens; at most 1 / ``COMMON`` of each."""
    share = min(1.0, SAMPLED_TEXTS / max(texts.count(), 1))
    counts = texts.select("text").sample(share, seed=5).mapInPandas(_count_sample, "first binary, second binary, n long") \
        .groupBy("first", "second").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(int(2 / COMMON) + 1).collect()
    least = COMMON * max((r["n"] for r in counts if r["second"] is None), default=0)
    common = [r for r in counts if r["second"] is not None and r["n"] >= least]
    return [bytes(r["second"]) for r in common if r["first"] is None], \
        [(bytes(r["first"]), bytes(r["second"])) for r in common if r["first"] is not None]


def _count_words(common: list[tuple[bytes, bytes]]):
    """Task code: how often each word and each of the common pairs (by their place in the list) occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[bytes, int] = {}
        places, pairs = {pair: k for k, pair in enumerate(common)}, Counter()

        def result():
            return pd.DataFrame({"word": [_hash(w) for w in counts], "n": list(counts.values())}, dtype=np.int64).assign(pair=False)

        for batch in batches:
            for text in batch["text"]:
                for w in words(text):
                    counts[w] = counts.get(w, 0) + 1
                counts[_END] = counts.get(_END, 0) + 1
                pairs.update(filter(places.__contains__, _pairs(text)))
                if len(counts) > 2 * _KNOWN_WORDS:
                    yield result()
                    counts.clear()
        yield result()
        yield pd.DataFrame({"word": [places[p] for p in pairs], "n": list(pairs.values())}, dtype=np.int64).assign(pair=True)

    return count


class _Words(dict):
    """Number of a frequent word; -1 - hash of any other."""

    def __init__(self, frequent: np.ndarray):
        super().__init__()
        self.numbers = {h: k for k, h in enumerate(frequent.tolist())}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        h = _hash(word)
        self[word] = number = self.numbers.get(h, -1 - h)
        return number


def _split(keys: np.ndarray, row: np.ndarray, shards: int):
    """(shard, places of its keys), the keys of a row staying together."""
    shard = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % shards
    order = np.argsort(shard * (int(row[-1]) + 1 if len(row) else 1) + row, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    return ((s, order[a:b]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a)


BLOCK = "shard int, kind string, rows binary, trained binary, lengths binary, keys binary"


def _blocks(model, shards: int):
    """Task code: every document's pairs, packed by shard, and what is known of it already."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, counts, context_log, common, common_log = model.value
        count_log = np.log10(counts + ADDED)
        numbers, start = _Words(frequent), len(frequent)
        end, base = numbers.numbers[END], np.int64(len(frequent) + 1)
        part, seen = TaskContext.get().partitionId() << 33, 0
        chunk: list[np.ndarray] = []
        flags: list[bool] = []
        names: list[int] = []

        def packed():
            lengths = np.array([len(c) for c in chunk])
            ids, row = np.concatenate(chunk), np.repeat(np.arange(len(chunk)), lengths)
            name, trained = part + seen - len(chunk) + np.arange(len(chunk)), np.array(flags)
            before = np.roll(ids, 1)
            before[np.cumsum(lengths) - lengths] = start
            rare = (ids < 0) | (before < 0)
            pairs = np.where(rare, -1, before * base + ids)
            place = np.searchsorted(common, pairs).clip(max=len(common) - 1)
            settled = common[place] == pairs
            # What rare words add, as themselves and as contexts, comes from their shards.
            about = np.stack([lengths, np.bincount(row, (ids >= 0) & (counts[ids.clip(0)] > 0), len(chunk)),
                              np.bincount(row, np.where(ids >= 0, count_log[ids.clip(0)], 0), len(chunk)),
                              np.bincount(row, np.where(before >= 0, context_log[before.clip(0)], 0) + np.where(settled, common_log[place], 0), len(chunk))])
            yield int(name[0] % shards), "text", name.tobytes(), np.array(names).tobytes(), b"", about.astype(float).tobytes()
            few, most = np.flatnonzero(rare), np.flatnonzero(~rare & ~settled)
            home = np.where(ids < 0, ids, before)[few]
            for kind, keys, rows in (("pair", pairs[most], row[most]), ("rare", home, row[few])):
                for shard, at in _split(keys, rows, shards):
                    held, n = np.unique(rows[at], return_counts=True)
                    if kind == "rare":
                        data = before[few[at]].tobytes() + ids[few[at]].tobytes()
                    else:  # Pairs of numbers fit into 42 bits: the upper 16 and lower 32 bits stand apart to save the rest.
                        key = keys[at].astype(np.uint64)
                        data = (key >> np.uint64(32)).astype(np.uint16).tobytes() + key.astype(np.uint32).tobytes()
                    yield shard, kind, name[held].tobytes(), trained[held].tobytes(), n.astype(np.int32).tobytes(), data

        size = 0
        for batch in batches:
            for doc, text, trained in zip(batch["id"], batch["text"], batch["trained"]):
                w = words(text)
                ids = np.fromiter(map(numbers.__getitem__, w), np.int64, len(w))
                chunk.append(np.append(ids, end))
                flags.append(trained)
                names.append(doc)
                seen, size = seen + 1, size + len(w) + 1
                if size >= CHUNK_TOKENS:
                    yield pd.DataFrame(list(packed()), columns=["shard", "kind", "rows", "trained", "lengths", "keys"])
                    chunk, flags, names, size = [], [], [], 0
        if chunk:
            yield pd.DataFrame(list(packed()), columns=["shard", "kind", "rows", "trained", "lengths", "keys"])

    return send


def _joined(parts: pd.Series, kind) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def _halves(parts: pd.Series, share: int, kinds: tuple) -> list[np.ndarray]:
    """Two arrays that stand one after the other in every part, the first in one ``share``-th of its bytes."""
    return [np.frombuffer(b"".join(half), kind) for half, kind in
            zip(([b[:len(b) // share] for b in parts], [b[len(b) // share:] for b in parts]), kinds)]


# What a shard knows of a text. Shards return these packed, for so many neighbouring texts together.
_SUMS, _TOGETHER = np.dtype([("row", "i8"), ("id", "i8"), ("tokens", "f8"), ("known", "f8"), ("counts", "f8"), ("pairs", "f8")]), 256
_NO_ID = -2 ** 63


def _added(parts: pd.DataFrame) -> pd.DataFrame:
    return parts.groupby("row", as_index=False).agg({c: "max" if c == "id" else "sum" for c in _SUMS.names[1:]})


def _unpacked(packed: pd.DataFrame) -> pd.DataFrame:
    return _added(pd.DataFrame(np.frombuffer(b"".join(packed["sums"]), _SUMS)))


def _sums(model, strength: float, whole: float):
    """Task code: one shard's part of every document's sums. Builds the shard's trie from the training pairs."""
    def score(blocks: pd.DataFrame) -> pd.DataFrame:
        frequent, counts, *_ = model.value
        out = []
        texts = blocks[blocks["kind"] == "text"]
        if len(texts):
            about = np.concatenate([np.frombuffer(b).reshape(4, -1) for b in texts["keys"]], axis=1)
            out.append(pd.DataFrame({"row": _joined(texts["rows"], np.int64), "id": _joined(texts["trained"], np.int64), "tokens": about[0],
                                     "known": about[1], "counts": about[2], "pairs": about[3]}))
        for kind in ("pair", "rare"):
            own = blocks[blocks["kind"] == kind]
            if not len(own):
                continue
            rows, n = _joined(own["rows"], np.int64), _joined(own["lengths"], np.int32)
            trained = np.repeat(_joined(own["trained"], bool), n)
            row, sums = np.repeat(np.arange(len(rows)), n), {}
            if kind == "rare":
                first, second = _halves(own["keys"], 2, (np.int64, np.int64))
                names, numbers = np.unique(np.concatenate([first, second]), return_inverse=True)
                first, second = numbers[:len(first)], numbers[len(first):]
                count = np.where(names < 0, np.bincount(second[trained], minlength=len(names)), counts[names.clip(0)])
                keys, base = (first * len(names) + second).astype(np.uint64), len(names)
                ends = names[second] < 0
                sums = {"known": np.bincount(row, ends & (count[second] > 0), len(rows)),
                        "counts": np.bincount(row, np.where(ends, np.log10(count + ADDED)[second], 0), len(rows)),
                        "pairs": np.bincount(row, np.where(ends, np.log10(strength / (count + strength))[second], 0), len(rows))}
            else:
                high, low = _halves(own["keys"], 3, (np.uint16, np.uint32))
                keys, base, count = (high.astype(np.uint64) << np.uint64(32)) | low, len(frequent) + 1, counts
            every, at = np.unique(keys, return_inverse=True)
            together = np.bincount(at[trained], minlength=len(every))
            first, second = (every // np.uint64(base)).astype(np.int64), (every % np.uint64(base)).astype(np.int64)
            seen = together > 0
            with tempfile.TemporaryFile() as file:
                share = (count[second[seen]] + ADDED) / whole
                trie = PairTrie(first[seen], second[seen], np.log10(1 + together[seen] / (strength * share)), base, file)
                value = trie.find(first, second)
                del trie
            sums["pairs"] = sums.get("pairs", 0) + np.bincount(row, value[at], len(rows))
            out.append(pd.DataFrame({"row": rows, "id": _NO_ID, **sums}))
        sums = _added(pd.concat(out).reindex(columns=list(_SUMS.names)).fillna(0)).to_records(index=False).astype(_SUMS)
        texts, first = np.unique(sums["row"] // _TOGETHER, return_index=True)
        return pd.DataFrame({"texts": texts, "sums": [part.tobytes() for part in np.split(sums, first[1:])]})

    return score


def _trained(texts: DataFrame, strength: float):
    """The part of the model that every task gets, all tokens of training, and these with what is added to every count."""
    common_words, common = common_parts(texts)
    counts = saved(texts.filter("trained").select("text").mapInPandas(_count_words(common), "word long, n long, pair boolean")
                   .groupBy("word", "pair").agg(F.sum("n").alias("n")), "word-counts")
    single = counts.filter("not pair")
    total, distinct = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    always = sorted({END, *map(_hash, common_words), *(_hash(w) for pair in common for w in pair if w != _START)})
    known = single.filter((F.col("n") >= total * FREQUENT) | F.col("word").isin(always)).orderBy(F.desc("n"), "word").toPandas()
    frequent, n = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    untrained = np.setdiff1d(np.array(always, np.int64), frequent)
    frequent, n = np.append(frequent, untrained), np.append(n, np.zeros(len(untrained), np.int64))
    n = np.append(n, n[frequent == END])  # the start of a text, which follows no word
    whole = total + ADDED * (distinct + 1)

    numbers = {h: k for k, h in enumerate(frequent.tolist())} | {_hash(_START): len(frequent)}
    together = dict(counts.filter("pair").select("word", "n").collect())
    keys, values = [-2], [0.0]  # no pair has this key
    for k, (first, second) in enumerate(common):
        second = numbers[_hash(second)]
        keys.append(numbers[_hash(first)] * (len(frequent) + 1) + second)
        values.append(np.log10(1 + together.get(k, 0) / (strength * (n[second] + ADDED) / whole)))
    order = np.argsort(keys)
    model = frequent, n, np.log10(strength / (n + strength)), np.array(keys, np.int64)[order], np.array(values)[order]
    return texts.sparkSession.sparkContext.broadcast(model), total, whole


def score_texts(docs: DataFrame, folds: int = 10, held_out: int = 0, strength: float = 500.0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how likely its text is under a model of the other folds.

    ``base_score`` is the log10 probability under word frequencies alone,
    ``score`` that under the pair model, both over all words and one end.
    ``n_tokens`` counts those, ``n_known`` the ones that training has seen and
    ``train_tokens`` all tokens of training. Null and empty texts consist of
    their end. Ids are integers; rows without one are scored but never trained
    on. ``strength`` is how many tokens the plain frequencies count for against
    the pairs that follow a word.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("trained", F.coalesce(crc_remainder("id", folds) != held_out, F.lit(False))) \
        .withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(_NO_ID)))
    model, total, whole = _trained(texts, strength)
    shards = int(total // SHARD_TOKENS + 1)
    sums = texts.mapInPandas(_blocks(model, shards), BLOCK).groupBy("shard") \
        .applyInPandas(_sums(model, strength, whole), "texts long, sums binary").groupBy("texts") \
        .applyInPandas(_unpacked, "row long, id long, tokens double, known double, counts double, pairs double")
    base = F.col("counts") - F.col("tokens") * float(np.log10(whole))
    name = F.when(F.col("id") != _NO_ID, F.col("id"))
    return sums.withColumn("id", name).select(
        F.col("id").alias(id_col), (crc_remainder("id", folds) == held_out).alias("held_out"), F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("pairs")).alias("score"))
