"""Finding benchmark items in training text: BM25 retrieval with block-max pruning, then overlap checks.

The test items form an inverted index. Every passage of every document is a
query: two neighbouring stretches of text, each as long as the longest item, so
that each item lies whole in some passage. An item is retrieved when its BM25
score reaches a share of the score it has for its own text. Items stand in
blocks, and the index keeps each term's largest score per block; a passage
whose summed maxima stay below the threshold in a block is not scored there. No item above the threshold is lost by that. Retrieved items
count only if the passage also holds enough of both their question and their
answer word for word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import id_and_text, saved

_PUNCTUATION = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SENTENCE_END = re.compile(r"[.!?\n]\s+(?=\S)")
K1, B = 1.2, 0.75
BLOCK = 4
# Text of the test items indexed at once, in bytes; a larger set is searched in several passes.
INDEX_BYTES = 32 << 20
# Bounds (one per stretch of text and block of items) held at once while a text is searched.
CELLS = 1 << 20


def words(text: str) -> list[bytes]:
    """Lower-cased words, split at white space and ASCII punctuation, as UTF-8."""
    return text.lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


def _grams(tokens: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(3, len(tokens))
    return {tuple(tokens[k:k + n]) for k in range(len(tokens) - n + 1)} if n else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item up to its last sentence, and of its last sentence; of a single sentence, the
    last third is the answer."""
    cut = [m.end() for m in _SENTENCE_END.finditer(text.rstrip())]
    question, answer = (words(text[:cut[-1]]), words(text[cut[-1]:])) if cut else ([], [])
    if len(question) < 3 or len(answer) < 3:
        every = words(text)
        at = len(every) - len(every) // 3
        question, answer = every[:at], every[at:]
    return question, answer


class Statistics(NamedTuple):
    """What BM25 needs to know of all test items: their number, mean length, and in how many each word stands."""

    items: int
    mean: float
    frequency: dict[bytes, int]


class ItemIndex:
    """BM25 postings of test items; scores are shares of the item's score for its own text.

    ``about`` describes the whole benchmark, also where ``items`` are only a part of it.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, about: Statistics):
        texts = [(i, words(t), t) for i, t in items]
        texts = [x for x in texts if x[1]]
        self.threshold = threshold
        self.ids = [i for i, _, _ in texts]
        self.parts = [tuple(_grams(p) for p in question_and_answer(t)) for _, _, t in texts]
        self.span = max((len(w) for _, w, _ in texts), default=1)
        n, mean, frequency = about
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for k, (_, w, _) in enumerate(texts):
            share = {t: math.log(1 + (n - frequency[t] + 0.5) / (frequency[t] + 0.5))
                     * c * (K1 + 1) / (c + K1 * (1 - B + B * len(w) / mean)) for t, c in Counter(w).items()}
            own = sum(share.values())
            for t, s in share.items():
                postings.setdefault(t, []).append((k, s / own))
        self.terms = {t: k for k, t in enumerate(postings)}
        self.postings = [(np.array([k for k, _ in p]), np.array([s for _, s in p])) for p in postings.values()]
        # Blocks of all terms one after the other: term k has those from block_at[k] to block_at[k + 1].
        blocks = []
        for held, scores in self.postings:
            block, start = np.unique(held // BLOCK, return_index=True)
            blocks.append((block, np.maximum.reduceat(scores, start)))
        self.block_at = np.cumsum([0] + [len(b) for b, _ in blocks])
        self.block_ids = np.concatenate([b for b, _ in blocks]) if blocks else np.zeros(0, int)
        self.block_most = np.concatenate([m for _, m in blocks]) if blocks else np.zeros(0)
        self.n_blocks = len(texts) // BLOCK + 1

    def search(self, text: str) -> list[tuple[int, float]]:
        """(position of the item, score) of every item that some passage holds."""
        tokens = words(text)
        ids = np.fromiter(map(self.terms.get, tokens, repeat(-1)), np.int64, len(tokens))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return []
        pairs = np.unique((at // self.span) * len(self.terms) + ids[at])  # each term once per stretch
        stretch, term = np.divmod(pairs, len(self.terms))
        best: dict[int, float] = {}
        # Some stretches at a time, so that memory does not grow with the text; the last one of each turn opens the next.
        turn = max(1, CELLS // self.n_blocks)
        for first in range(0, int(stretch[-1]) + 1, turn):
            a, b = np.searchsorted(stretch, (first, first + turn + 1))
            if a < b:
                self._search_stretches(tokens, first, turn, stretch[a:b] - first, term[a:b], best)
        return sorted(best.items())

    def _search_stretches(self, tokens: list[bytes], first: int, turn: int, stretch: np.ndarray, term: np.ndarray, best: dict[int, float]) -> None:
        """Adds to ``best`` what the ``turn`` passages from stretch ``first`` on hold; a passage is a stretch and the next."""
        # Largest possible score of each block for each stretch.
        n = self.block_at[term + 1] - self.block_at[term]
        entry = np.arange(n.sum()) + np.repeat(self.block_at[term] - np.cumsum(n) + n, n)
        last = min(turn, int(stretch[-1]) + 1) + 1
        bound = np.bincount(np.repeat(stretch, n) * self.n_blocks + self.block_ids[entry], self.block_most[entry],
                            last * self.n_blocks).reshape(last, self.n_blocks)
        open_ = bound[:-1] + bound[1:] >= self.threshold
        for k in np.flatnonzero(open_.any(axis=1)):
            held = np.unique(term[np.searchsorted(stretch, k):np.searchsorted(stretch, k + 2)])
            at = (first + k) * self.span
            for item, score in self._above(held, open_[k]):
                if score > best.get(item, 0.0) and self._verified(item, tokens[at:at + 2 * self.span]):
                    best[item] = score

    def _above(self, terms: np.ndarray, open_: np.ndarray) -> list[tuple[int, float]]:
        items = np.concatenate([self.postings[t][0] for t in terms])
        scores = np.concatenate([self.postings[t][1] for t in terms])
        kept = open_[items // BLOCK]
        total = np.bincount(items[kept], scores[kept])
        return [(int(k), float(total[k])) for k in np.flatnonzero(total >= self.threshold)]

    def _verified(self, item: int, passage: list[bytes], share: float = 0.5) -> bool:
        held: dict[int, set] = {}
        for part in self.parts[item]:
            n = len(next(iter(part))) if part else 0
            if n and n not in held:
                held[n] = {tuple(passage[k:k + n]) for k in range(len(passage) - n + 1)}
            if n and len(part & held[n]) < share * len(part):
                return False
        return True


def _held_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per item and different word, and one without a word that holds the item's length."""
    for batch in batches:
        rows = []
        for part, text in zip(batch["part"], batch["text"]):
            held = words(text)
            if held:
                rows += [(part, None, len(held)), *((part, w, 1) for w in set(held))]
        yield pd.DataFrame(rows, columns=["part", "word", "n"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, score) for every document and every test item that a passage of it holds.

    Null and empty texts hold nothing, items without words are in nothing.
    Repeated documents are reported once each; of repeated items each id is. The
    index in memory is bounded: a benchmark beyond ``INDEX_BYTES`` of text is
    split by item, and every part searches all documents. Word frequencies are
    those of the whole benchmark, so the split changes no score.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts)))
    held = saved(items.select("part", "text").mapInPandas(_held_words, "part long, word binary, n long"), "benchmark-words")
    count, mean = held.filter("word is null").agg(F.count("*"), F.avg("n")).first()
    frequency = held.filter("word is not null").groupBy("word").agg(F.count("*").alias("n"))
    texts = id_and_text(docs, id_col, text_col)
    found = None
    for part in range(parts):
        own = sorted(items.filter(F.col("part") == part).select("item", "text").collect(), key=str)
        known = frequency.join(held.filter(F.col("part") == part).select("word").distinct(), "word", "left_semi").collect()
        about = Statistics(count, mean or 1.0, {bytes(w): n for w, n in known})
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(own, threshold, about))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(i, index.value.ids[k], s) for i, t in zip(batch["id"], batch["text"])
                        for k, s in index.value.search(t)]
                yield pd.DataFrame(rows, columns=["id", "item", "score"])

        kinds = {name: kind.simpleString() for df in (texts, items.select("item")) for name, kind in ((f.name, f.dataType) for f in df.schema)}
        hits = texts.mapInPandas(search, f"id {kinds['id']}, item {kinds['item']}, score double")
        found = hits if found is None else found.unionByName(hits)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "score")
