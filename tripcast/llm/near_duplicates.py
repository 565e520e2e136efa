"""Near-duplicate documents by a chosen-path similarity join on word n-grams.

Every distinct text is a set of word n-grams. One run splits the sets
recursively: all sets of a bucket that share the same sampled n-gram (the
smallest under a hash of that run and depth) go on together. Buckets that are
small enough, or have been split often enough, are compared set by set. A pair
of similarity s survives one split with probability s, so runs are repeated
until a pair at the threshold has been missed by all of them with a chance of
at most 1 - recall.

Pairs are never written out. A pair belongs to the first run in which both sets
end in the same bucket; that bucket adds it to the number of links of both and
to a spanning forest, which the connected components join up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.tables import id_and_text, saved

DEPTH = 3
# Buckets up to this size are compared at once; larger ones are split further, then compared in pieces.
BUCKET = 200
_KNOWN_WORDS = 500_000


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def shingles(text: str, n: int, hashes: dict[str, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``n`` words; a shorter text is one run of all its words."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    mixed = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def runs_needed(threshold: float, recall: float) -> int:
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))) if threshold < 1 else 1


def _signatures(n: int, hashes_per_set: int):
    """Task code: digest of the shingle set and its smallest member under each hash function."""
    draw = np.random.default_rng(5)
    factor = draw.integers(1, 1 << 62, (hashes_per_set, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"]):
                held = shingles(text, n, hashes)
                if not len(held):
                    rows.append((i, None, None))
                else:
                    least = np.full(hashes_per_set, np.iinfo(np.uint64).max)
                    for k in range(0, len(held), 4096):
                        np.minimum(least, (held[k:k + 4096] * factor).min(axis=1), out=least)
                    rows.append((i, xxhash.xxh3_128_digest(held.tobytes()), (least >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pd.DataFrame(rows, columns=["id", "digest", "least"])

    return sign


def _buckets(sets: DataFrame, runs: int) -> DataFrame:
    """(rep, run, bucket, n): every bucket of at least two sets in which splitting ends."""
    sampled = [F.struct(F.lit(r).alias("run"), *[
        F.xxhash64(F.lit(r), F.slice("least", r * DEPTH + 1, d + 1)).alias(f"path{d}") for d in range(DEPTH)]) for r in range(runs)]
    rows = sets.select("rep", F.explode(F.array(*sampled)).alias("s")).select("rep", "s.*")
    ended = None
    for d in range(DEPTH):
        path = f"path{d}"
        shared = rows.groupBy(path).agg(F.count("*").alias("n")).filter("n > 1")
        rows = saved(rows.join(shared, path), "join-buckets")
        last = d == DEPTH - 1
        leaves = (rows if last else rows.filter(F.col("n") <= BUCKET)).select("rep", "run", F.col(path).alias("bucket"), "n")
        ended = leaves if ended is None else ended.unionByName(leaves)
        rows = rows.filter(F.col("n") > BUCKET).drop("n", path)
    return ended


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut so that no key is split between two of them."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cut = int(np.searchsorted(rest["key"].to_numpy(), rest["key"].iloc[-1])) if len(rest) else 0
        if cut:
            yield rest.iloc[:cut].reset_index(drop=True)
            rest = rest.iloc[cut:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def _groups(batch: pd.DataFrame) -> Iterator[slice]:
    start = np.flatnonzero(np.diff(batch["key"].to_numpy(), prepend=np.int64(0)) != 0)
    start = np.unique(np.concatenate([[0], start, [len(batch)]]))
    yield from (slice(a, b) for a, b in zip(start[:-1], start[1:]) if b - a > 1)


def _own_pairs(run: int, side: np.ndarray, pieces: int, buckets: np.ndarray, least: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of a group this group has to compare: those that met in no earlier run, of two
    different pieces if it joins two, and whose sampled n-grams agree often enough for the threshold."""
    own = ~np.eye(len(side), dtype=bool)
    if pieces > 1:
        own &= side[:, None] != side[None, :]
    for r in range(run):
        own &= (buckets[:, None, r] != buckets[None, :, r]) | (buckets[:, None, r] == 0)
    samples = least.shape[1]
    agree = np.zeros(own.shape, np.int32)
    for k in range(samples):
        agree += least[:, None, k] == least[None, :, k]
    # Five standard deviations below what a pair at the threshold shows on average.
    return own & (agree >= samples * threshold - 5 * math.sqrt(samples * threshold * (1 - threshold)))


def _columns(batch: pd.DataFrame):
    return (batch["run"].to_numpy(), batch["side"].to_numpy(), np.stack(batch["buckets"].to_numpy()), np.stack(batch["least"].to_numpy()))


def _candidates(threshold: float):
    """Task code: the members of each group that have a pair to compare there."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches):
            run, side, buckets, least = _columns(batch)
            keep = np.zeros(len(batch), bool)
            for g in _groups(batch):
                pieces = len(np.unique(side[g])) if batch["joins_two"].iat[g.start] else 1
                if pieces == 1 and batch["joins_two"].iat[g.start]:
                    continue
                keep[g] = _own_pairs(run[g.start], side[g], pieces, buckets[g], least[g], threshold).any(axis=1)
            yield batch.loc[keep]

    return find


def _overlaps(held: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes, from the shingles that at least two of the sets hold."""
    member = np.repeat(np.arange(len(held)), [len(h) for h in held])
    _, at, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    shared = n[at] > 1
    member, at = member[shared], (np.cumsum(n > 1) - 1)[at[shared]]
    order = np.argsort(at, kind="stable")
    member, at = member[order], at[order]
    both = np.zeros((len(held), len(held)), np.float64)
    width = 4096
    for first in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        a, b = np.searchsorted(at, [first, first + width])
        holds = np.zeros((len(held), width), np.float32)
        holds[member[a:b], at[a:b] - first] = 1
        both += holds @ holds.T
    return both


def _links(threshold: float):
    """Task code: exact comparison; per member its links in this group and the smallest member it is joined to."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches):
            run, side, buckets, least = _columns(batch)
            rep, copies, found = batch["rep"].to_numpy(), batch["copies"].to_numpy(), []
            for g in _groups(batch):
                pieces = 2 if batch["joins_two"].iat[g.start] else 1
                own = _own_pairs(run[g.start], side[g], pieces, buckets[g], least[g], threshold)
                held = [np.frombuffer(b, np.uint64) for b in batch["held"].iloc[g]]
                size = np.array([len(h) for h in held])
                both = _overlaps(held)
                linked = own & (both >= threshold * (size[:, None] + size[None, :] - both) - 1e-9)
                root, ids = np.arange(len(held)), rep[g]
                while True:  # spread the smallest position along the links
                    spread = np.minimum(root, np.where(linked, root[None, :], len(held)).min(axis=1))
                    if (spread == root).all():
                        break
                    root = spread
                for k in np.flatnonzero(linked.any(axis=1)):
                    found.append((ids[k], int(copies[g][linked[k]].sum()), ids[root[k]]))
            yield pd.DataFrame(found, columns=["rep", "links", "root"])

    return verify


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``class_id`` and ``links``.

    ``links`` is the number of other documents whose sets of ``n``-word runs
    have a Jaccard similarity of at least ``threshold``, equal texts included.
    Documents connected by links, directly or through others, share a class,
    named by its smallest id. Null and empty texts have no words, hence no
    links, and are classes of their own. Rows without an id are left out; rows
    that repeat an id count as one document each and share its class. Ids are
    integers.
    """
    runs = runs_needed(threshold, recall)
    texts = id_and_text(docs, id_col, text_col).filter("id is not null").withColumn("id", F.col("id").cast("long"))
    signed = saved(texts.mapInPandas(_signatures(n, runs * DEPTH), "id long, digest binary, least array<int>"), "join-sets")
    sets = saved(signed.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("least").alias("least")),
                 "join-distinct")

    ended = saved(_buckets(sets.select("rep", "least"), runs), "join-ended")
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "bucket")))  # at most one entry per run
    paths = ended.groupBy("rep").agg(by_run.alias("m")) \
        .select("rep", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.element_at("m", r), F.lit(0))).alias("buckets"))
    # Buckets that stay large are cut into pieces, and each two pieces are compared in a group of their own.
    pieces = F.ceil(F.col("n") / BUCKET).cast("int")
    groups = (ended.withColumn("pieces", F.when(F.col("n") <= BUCKET, 1).otherwise(pieces))
              .withColumn("side", F.pmod(F.xxhash64("rep"), F.col("pieces")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("rep", "run", "side", (F.col("side") != F.col("other")).alias("joins_two"),
                      F.xxhash64("run", "bucket", F.least("side", "other"), F.greatest("side", "other")).alias("key")))
    facts = paths.join(sets.select("rep", "copies", "least"), "rep")
    members = groups.join(facts, "rep").select("key", "rep", "run", "side", "joins_two", "copies", "buckets", "least")
    compared = saved(_by_group(members).mapInPandas(_candidates(threshold), members.schema), "join-candidates")

    def shingle(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for part in batches:
            yield pd.Series([shingles(t, n, hashes).tobytes() for t in part], dtype=object)

    wanted = compared.select(F.col("rep").alias("id")).distinct()
    held = texts.join(wanted, "id").dropDuplicates(["id"]).select(F.col("id").alias("rep"), F.pandas_udf(shingle, "binary")("text").alias("held"))
    found = saved(_by_group(compared.join(held, "rep")).mapInPandas(_links(threshold), "rep long, links long, root long"), "join-links")

    classes = connected_components(found.select(F.col("rep").alias("u"), F.col("root").alias("v")))
    linked = (found.groupBy("rep").agg(F.sum("links").alias("others"))
              .join(classes.withColumnRenamed("node", "rep"), "rep", "left"))
    about = sets.select("digest", "rep", "copies").join(linked, "rep", "left") \
        .select("digest", F.coalesce("component", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")) \
        .filter("links > 0")
    return signed.select("id", "digest").join(about, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
