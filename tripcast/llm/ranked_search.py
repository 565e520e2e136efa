"""Ranked lexical search turned round: documents stream past an index of the items.

The items' terms form an inverted index that every task holds. A task counts
the terms of each of its documents, finds by the index which items they speak
for, and keeps the best documents of every item in a heap of fixed size. The
heaps of all tasks are merged at the end. Documents are never shuffled; large
item sets are searched in blocks, so the index has a fixed limit.

Scores are a length-corrected term frequency times a rarity weight in whole
numbers, so equal documents score equally on any machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.tables import arrow_schema, id_and_text, saved

# ASCII letters in lower case and digits stay, other ASCII becomes a blank; bytes beyond ASCII belong to terms.
TO_TERMS = bytes((ord(chr(b).lower()) if chr(b).isalnum() else 32) if b < 128 else b for b in range(256))
# Text whose terms are listed at once, and entries of the index in one block of items.
STRETCH, BLOCK_ENTRIES = 1 << 22, 2_000_000
# Scores (documents times items) held at once.
CELLS = 1 << 20
HEAPS = "item int, id long, score long"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a stretch at a time."""
    plain, start = text.translate(TO_TERMS), 0
    while start < len(plain):
        end = len(plain) if len(plain) - start <= STRETCH else plain.find(b" ", start + STRETCH)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


class ItemIndex:
    """Inverted index of a block of items: term -> items that hold it, and how often."""

    def __init__(self, texts: list[bytes]):
        counts = [reduce(lambda a, b: a + b, map(Counter, terms(t)), Counter()) for t in texts]
        self.items = len(texts)
        self.number = {t: k for k, t in enumerate(sorted(set().union(*counts)))}
        lists = sorted((self.number[t], i, n) for i, c in enumerate(counts) for t, n in c.items())
        term, self.item, self.times = np.array(lists, np.int64).reshape(-1, 3).T
        self.start = np.searchsorted(term, np.arange(len(self.number) + 1))

    def counted(self, text: bytes) -> tuple[int, dict[int, int]]:
        """Number of terms of a text, and how often each term of the index occurs in it."""
        size, held = 0, Counter()
        for part in terms(text):
            size += len(part)
            held.update(filter(self.number.__contains__, part))
        return size, {self.number[t]: n for t, n in held.items()}

    def scores(self, weights: np.ndarray, found: list[dict[int, int]], middles: np.ndarray) -> np.ndarray:
        """Score of every item (column) for each document (row), given its term counts and length measure."""
        total = np.zeros(len(found) * self.items, np.int64)
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = np.array([t for f in found for t in f], np.int64)
        times = np.array([n for f in found for n in f.values()], np.int64)
        gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * middles[doc]))
        many = self.start[term + 1] - self.start[term]
        place = np.arange(many.sum()) + np.repeat(self.start[term] - np.cumsum(many) + many, many)
        np.add.at(total, np.repeat(doc, many) * self.items + self.item[place], np.repeat(gain, many) * self.times[place])
        return total.reshape(len(found), self.items)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of the items in blocks whose terms fit the index limit, one block on the driver at a time."""
    ids, texts, entries = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["id"])
        texts.append(bytes(row["text"]))
        entries += 1 + sum(map(len, terms(texts[-1])))
        if entries >= BLOCK_ENTRIES:
            yield ids, texts
            ids, texts, entries = [], [], 0
    if ids:
        yield ids, texts


def _statistics(docs: DataFrame, shared, size: int) -> tuple[int, int, np.ndarray]:
    """Documents that have terms, all their terms, and the documents that hold each term of the index."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, held, docs_, words = shared.value, np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                n, found = index.counted(text.as_py())
                docs_, words = docs_ + (n > 0), words + n
                held[list(found)] += 1
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *seen.tolist()], "n": [docs_, words, *held[seen].tolist()]}, arrow_schema("term long, n long"))

    sums = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(size)], np.int64)


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """(item, id, score): for each item of the index the ``k`` best documents of every task."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(index)
    total, words, held = _statistics(docs, shared, len(index.number))
    weights = spark.sparkContext.broadcast(np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(n) + 1))) for n in held], np.int64))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, heaps = shared.value, [[] for _ in range(shared.value.items)]
        least, many = np.ones(index.items, np.int64), max(1, CELLS // max(1, index.items))

        def offer(ids: list, sizes: list[int], found: list[dict[int, int]]) -> None:
            middles = np.array([75 + 25 * n * total // words for n in sizes], np.int64)
            score = index.scores(weights.value, found, middles)
            for row, item in zip(*np.nonzero(score >= least)):
                # Equal scores: the smaller id is better, no id the worst.
                entry = (int(score[row, item]), ids[row] is not None, -(ids[row] or 0))
                heap = heaps[item]
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    least[item] = heap[0][0]

        for batch in batches:
            ids, sizes, found = [], [], []
            for number, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                n, held = index.counted(text.as_py())
                if held:
                    ids.append(number), sizes.append(n), found.append(held)
                if len(ids) == min(many, 256):
                    offer(ids, sizes, found)
                    ids, sizes, found = [], [], []
            if ids:
                offer(ids, sizes, found)
        rows = [(item, -number if known else None, score) for item, heap in enumerate(heaps) for score, known, number in heap]
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "id", "score"), row)) for row in rows], arrow_schema(HEAPS))

    return docs.mapInArrow(best, HEAPS)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item, those that share a term with it.

    Equal scores are ranked by ascending doc_id, a null id last. Null and empty
    texts have no terms: such documents are never found, such items find
    nothing. Equal item rows count once; items that share an id but not their
    text are ranked each for itself. Repeated documents are ranked each.
    """
    texts = id_and_text(docs, id_col, text_col).select(F.col("id").cast("long"), F.col("text").cast("binary"))
    wanted = id_and_text(items, item_col, item_text_col).select("id", F.col("text").cast("binary")).distinct()
    spark, found = docs.sparkSession, []
    for ids, item_texts in _blocks(wanted):
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {wanted.schema['id'].dataType.simpleString()}")
        heaps = saved(_search(texts, ItemIndex(item_texts), k), "search-heaps")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found.append(heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(F.broadcast(names), "item")
                     .select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    if not found:
        return wanted.select(F.col("id").alias("item_id"), F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found)
