"""Quality selection by importance resampling with hashed n-gram models.

Two generative models, bags of hashed words and word pairs, are counted: one
over documents known to be good, one over the whole corpus. A document's
importance weight is the ratio of its probability under the two, per n-gram. Documents are
drawn without replacement in proportion to their weights: seeded Gumbel noise
is added to the log weights and the k largest sums are kept.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import id_and_text, saved

FEATURES = 1 << 12
SMOOTHING = 10.0
_CORE = re.compile(r"\w(?:.*\w)?", re.S)
# Spellings remembered per task with their hashes; beyond this many the memory starts afresh.
_KNOWN_WORDS = 500_000


class _Hashes(dict):
    """Two 32-bit hashes per spelling, packed into one number: the word, and the signs around it."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        core = _CORE.search(token)
        word, signs = (core[0], f"{token[:core.start()]} {token[core.end():]}") if core else ("", token)
        self[token] = both = (zlib.crc32(word.encode("utf-8", "replace")) << 32) | zlib.crc32(signs.encode("utf-8", "replace"))
        return both


def ngram_counts(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Counts per bucket of words, of the signs around them, and of pairs of neighbouring words. A word
    that repeats the one before it counts as the pair "repeat", whatever the word."""
    tokens = text.split()
    both = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    word, signs = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    pair = (word[:-1] * np.uint64(0x9E3779B1) + word[1:] * np.uint64(0x85EBCA77)) >> np.uint64(7)
    pair[word[:-1] == word[1:]] = 1
    return np.bincount((np.concatenate([word, signs, pair]) & np.uint64(FEATURES - 1)).astype(np.int64), minlength=FEATURES)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per bucket and task: counts in all documents and in the good examples."""
    hashes, total, target = _Hashes(), np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"]):
            counts = ngram_counts(text, hashes)
            total += counts
            if good:
                target += counts
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": seen, "total": total[seen], "target": target[seen]})


def _marked(docs: DataFrame, good_ids: DataFrame, examples: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text, good): at most ``examples`` ids, chosen by hash, are marked, so their list can be broadcast."""
    ids = good_ids.select(F.col(good_ids.columns[0]).alias("id")).dropna().distinct()
    ids = ids.orderBy(F.xxhash64("id"), "id").limit(examples).withColumn("good", F.lit(True))
    return id_and_text(docs, id_col, text_col).join(F.broadcast(ids), "id", "left") \
        .select("id", "text", F.coalesce("good", F.lit(False)).alias("good"))


def log_weight(text: str, good: bool, target: np.ndarray, total: np.ndarray, hashes: dict[str, int]) -> float:
    """Log of the text's probability under the target model over that under the raw one, per n-gram.

    The text's own n-grams are first taken out of the counts it went into;
    otherwise every text would look typical of the model that has seen it.
    Rare buckets are drawn towards a ratio of one.
    """
    n = ngram_counts(text, hashes)
    bucket = np.flatnonzero(n)
    n, own = n[bucket], n.sum()
    rest, rest_total = total[bucket] - n, total.sum() - own
    held, held_total = (target[bucket] - n, target.sum() - own) if good else (target[bucket], target.sum())
    if held_total <= 0 or rest_total <= 0:
        return 0.0
    share = held_total / rest_total
    return float((n * np.log((held + SMOOTHING * share) / (rest + SMOOTHING) / share)).sum() / max(own, 1))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """A bound such that ``k`` rows of ``column`` (finite doubles) are at or above it, more only if values tie.

    Each pass counts the rows per bin of the remaining range, so only ``bins``
    counts reach the driver and no sort of the table is needed.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        if low + width <= low or high - width >= high:
            break
        bin_of = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        inside = df.filter(F.col(column).between(low, high)).groupBy(bin_of.alias("bin")) \
            .agg(F.count("*").alias("n"), F.min(column).alias("least"), F.max(column).alias("most")).collect()
        for row in sorted(inside, reverse=True):
            if above + row["n"] >= k:
                break
            above += row["n"]
        low, high = row["least"], row["most"]
        if above + row["n"] == k:
            break
    return low


def _drawn(docs: DataFrame, good_ids: DataFrame, keep: int | None, tolerance: float, temperature: float, seed: int,
           examples: int, id_col: str, text_col: str) -> DataFrame:
    marked = _marked(docs, good_ids, examples, id_col, text_col)
    counts = marked.select("text", "good").mapInPandas(_count, "bucket int, total long, target long") \
        .groupBy("bucket").agg(F.sum("total"), F.sum("target")).collect()  # at most FEATURES rows
    total, target = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for bucket, n, m in counts:
        total[bucket], target[bucket] = n, m
    models = docs.sparkSession.sparkContext.broadcast((target, total))

    def weigh(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for texts, goods in batches:
            yield pd.Series([log_weight(t, g, *models.value, hashes) for t, g in zip(texts, goods)], dtype=float)

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = saved(marked.select("id", F.pandas_udf(weigh, "double")("text", "good").alias("log_weight")).filter("log_weight <> 0")
                   .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)) * temperature), "quality-weights")
    available, likelier = scored.agg(F.count("*"), F.count_if(F.col("log_weight") > -tolerance)).first()
    k = min(available, likelier if keep is None else keep)
    return scored.withColumn("chosen", F.col("draw") >= (kth_largest(scored, "draw", k) if k else math.inf))


def resample(docs: DataFrame, good_ids: DataFrame, keep: int | None = None, tolerance: float = 0.2, temperature: float = 0.005,
             seed: int = 11, examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents: id, ``log_weight`` and ``draw`` (weight plus noise), one row per chosen input row.

    Weights are per n-gram, so that long texts do not outweigh short ones.
    ``keep`` is the number to draw; by default as many as have n-grams that are
    on average at most ``tolerance`` (in natural logs) rarer in good text than
    in the corpus. ``temperature`` scales the noise: at 1 the draw follows the
    weights exactly, near 0 it takes the largest.
    The target model is counted over at most ``examples`` good documents, the
    raw one over all documents. Null and empty texts have no n-grams and are
    never chosen; without good examples nothing tells documents apart and none
    is. Rows that repeat an id and text are chosen or left together.
    """
    return _drawn(docs, good_ids, keep, tolerance, temperature, seed, examples, id_col, text_col) \
        .filter("chosen").drop("chosen").withColumnRenamed("id", id_col)


def keep_resampled(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The same choice as ``resample``, as the chosen rows of ``docs`` with all their columns."""
    chosen = resample(docs, good_ids, id_col=id_col, **settings).select(id_col).distinct()
    return docs.join(chosen, id_col, "left_semi").select(docs.columns)
