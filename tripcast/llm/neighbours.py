"""Approximate nearest neighbours along shifted space-filling curves.

Several random projections, each shifted by its own offset, lay every vector on
a Hilbert curve. Vectors that are near each other mostly stand near each other
on some of the curves. Spark sorts the vectors along every curve; a query looks
at all vectors up to a window away on each, and the nearest by exact cosine
are merged over the curves.

The window is measured, not guessed: for a sample of queries the true
neighbours are found by a full scan, and the window is made as wide as it has
to be for the wanted share of them to lie within it on at least one curve. The
recall is therefore the same for small and large tables; how much work that
takes depends on how much structure the vectors have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.tables import saved

# Vectors of one stretch of a curve that a task compares with its queries.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (integers below 2**bits) on the Hilbert curve through the grid.

    Axes times bits must not exceed 63. Works bit plane by bit plane on all rows at once: undo the
    rotations and reflections of each plane, then read the axes as one Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    plane = 1 << (bits - 1)
    while plane > 1:
        low = plane - 1
        for k in range(axes):
            high = (x[k] & plane) != 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
        plane >>= 1
    for k in range(1, axes):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    plane = 1 << (bits - 1)
    while plane > 1:
        flip ^= np.where(x[-1] & plane, plane - 1, 0)
        plane >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for k in range(axes):
            key = (key << 1) | ((x[k] >> b) & 1)
    return key


def _keys(curves: int, axes: int, bits: int, size: int):
    """Task code: the position of every vector on each curve."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = np.random.default_rng(29)
        maps = [(np.linalg.qr(draw.standard_normal((size, axes)))[0], draw.random(axes)) for _ in range(curves)]
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["embedding"].to_numpy()).astype(float)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for curve, (axis, shift) in enumerate(maps):
                # Coordinates of unit vectors spread by 1 / sqrt(size); half the grid is left for the shift.
                y = (x @ axis * np.sqrt(size) / 3 + 1) / 4 + shift / 2
                cells = np.clip(y * 2 ** bits, 0, 2 ** bits - 1).astype(np.int64)
                yield pd.DataFrame({"curve": curve, "key": hilbert_keys(cells, bits), "id": batch["id"]})

    return place


def _ranked(keys: DataFrame) -> DataFrame:
    """(curve, id, at): the place of each row in the order of its curve, without sorting a curve in one task."""
    rows = saved(keys.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
                 .select("curve", "id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "curve-order")
    parts = rows.groupBy("curve", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n")
    return saved(rows.join(parts.withColumn("before", before), ["curve", "part"])
                 .select("curve", "id", (F.col("row") - F.col("first") + F.col("before")).alias("at")), "curve-places")


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query position, id, cosine) of the ``k`` nearest vectors of each query, equal ones by smaller id."""
    q = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    norms = np.linalg.norm(vectors, axis=1)
    about = q @ (vectors / norms[:, None]).T
    least = -np.partition(-about, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    found = []
    for row in range(len(q)):
        near = np.flatnonzero(about[row] >= least[row] - 1e-9)
        # Summed element by element, equal vectors get equal scores.
        exact = (queries[row] * vectors[near]).sum(axis=1) / (np.sqrt((queries[row] ** 2).sum()) * np.sqrt((vectors[near] ** 2).sum(axis=1)))
        order = np.lexsort((ids[near], -exact))[:k]
        found += [(row, int(ids[near[j]]), float(exact[j])) for j in order]
    return found


def _merge(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.dropDuplicates(["query", "id"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _window(vectors: DataFrame, wanted: DataFrame, places: DataFrame, k: int, recall: float, sample: int) -> int:
    """Distance along the curves within which the wanted share of the sample's true neighbours lies."""
    shown = vectors.join(wanted, "id", "left_semi").orderBy(F.xxhash64("id")).limit(sample).select("id", "embedding").toPandas()
    chosen = shown["id"].to_numpy(), np.stack(shown["embedding"].to_numpy()).astype(float)
    shared = vectors.sparkSession.sparkContext.broadcast(chosen)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, queries = shared.value
        for batch in batches:
            if len(batch):
                near = nearest(queries, np.stack(batch["embedding"].to_numpy()).astype(float), batch["id"].to_numpy(), k)
                yield pd.DataFrame([(names[r], i, s) for r, i, s in near], columns=["query", "id", "score"])

    true = _merge(vectors.select("id", "embedding").mapInPandas(scan, "query long, id long, score double"), k).select("query", "id")
    own = places.select("curve", F.col("id").alias("query"), F.col("at").alias("from"))
    apart = true.join(places, "id").join(own, ["curve", "query"]).groupBy("query", "id").agg(F.min(F.abs(F.col("at") - F.col("from"))).alias("apart"))
    return max(1, int(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] + 1))


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5, recall: float = 0.95, curves: int = 8, axes: int = 8, bits: int = 7,
                       sample: int = 100, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest others of each vector whose id is divisible by ``every``.

    ``score`` is the cosine in double precision, equal scores are ranked by
    smaller id. Null and zero vectors and those with null or non-finite
    components take no part. Vectors are compared with those of their own
    length, each length in a search of its own. Of equal vectors only the k + 1
    smallest ids can be among the k nearest, so only those are searched, and
    equal queries are searched once. A table with fewer others gives fewer
    rows, an empty one none.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding")) \
        .filter(F.col("id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    asked = valid.filter(F.col("id") % every == 0).select(F.size("embedding").alias("size")).distinct()
    sizes = sorted(r["size"] for r in asked.collect())
    if not sizes:
        return valid.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")).filter(F.lit(False))
    found = [_of_one_length(valid.filter(F.size("embedding") == size), size, every, k, recall, curves, min(axes, size), bits, sample) for size in sizes]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def _of_one_length(valid: DataFrame, size: int, every: int, k: int, recall: float, curves: int, axes: int, bits: int, sample: int) -> DataFrame:
    """(query_id, rank, id, score) among vectors of ``size`` components, some of which ask."""
    equal = Window.partitionBy("embedding")
    kept = saved(valid.withColumn("nth", F.row_number().over(equal.orderBy("id"))).filter(F.col("nth") <= k + 1)
                 .withColumn("rep", F.min("id").over(equal)), "vectors")
    asked = saved(valid.filter(F.col("id") % every == 0).join(kept.filter("nth = 1").select("embedding", "rep"), "embedding")
                  .select(F.col("id").alias("query_id"), "rep"), "vector-queries")
    wanted = asked.select(F.col("rep").alias("id")).distinct()

    places = _ranked(kept.select("id", "embedding").mapInPandas(_keys(curves, axes, bits, size), "curve int, key long, id long"))
    window = _window(kept, wanted, places, k + 1, recall, sample)
    block = lambda at: F.floor(at / BLOCK)
    standing = places.select("curve", block(F.col("at")).alias("block"), "id", F.lit(False).alias("asks"))
    asking = places.join(wanted, "id", "left_semi").select(
        "curve", F.explode(F.sequence(block(F.greatest(F.col("at") - window, F.lit(0))), block(F.col("at") + window))).alias("block"), "id",
        F.lit(True).alias("asks"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        x, asks, ids = np.stack(group["embedding"].to_numpy()), group["asks"].to_numpy(), group["id"].to_numpy()
        names = ids[asks]
        near = nearest(x[asks], x[~asks], ids[~asks], k + 1) if asks.any() and not asks.all() else []
        return pd.DataFrame([(names[r], i, s) for r, i, s in near], columns=["query", "id", "score"])

    found = standing.unionByName(asking).join(kept.select("id", "embedding"), "id") \
        .groupBy("curve", "block").applyInPandas(search, "query long, id long, score double")
    merged = asked.join(_merge(found, k + 1).drop("rank").withColumnRenamed("query", "rep"), "rep").filter("id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
