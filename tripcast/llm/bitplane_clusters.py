"""Centroid clustering of 64-component vectors by counting bits.

Components become whole numbers. The k-th binary digits of a vector's 64
components are packed into one 64-bit word, its k-th bit plane. The dot product
of two vectors is then a weighted sum of the bits that their planes share:
plane i of one and plane j of the other count 2**(i + j) each, and the highest
plane, the sign in two's complement, counts negatively. Distances are exact, so
every run on any cluster gives the same clusters.

Vectors stay packed where they lie. Each round sends only one sum per task and
cluster through a shuffle, and the centroids, of fixed size, to the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import arrow_schema, saved

WIDTH = 64
# Beyond this many digits a squared distance might not fit a long.
MOST_DIGITS = 28
# Vectors compared with all centroids at once.
CHUNK = 4096
PARTS = "cluster int, n long, total array<long>"


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the highest is the sign."""
    weights = np.left_shift(np.int64(1), np.arange(planes, dtype=np.int64))
    weights[-1] *= -1
    return weights


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes (rows x planes, uint64) of integer vectors (rows x 64)."""
    shift = np.arange(planes, dtype=np.int64)[None, :, None]
    bits = ((values.astype(np.int64)[:, None, :] >> shift) & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def sums(planes: np.ndarray) -> np.ndarray:
    """Componentwise sum of the packed vectors."""
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def dots(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot product of each packed vector with each of the others."""
    weights, total = plane_weights(planes.shape[1]), np.zeros((len(planes), len(others)), np.int64)
    for i, wi in enumerate(weights):
        for j, wj in enumerate(weights):
            total += wi * wj * np.bitwise_count(planes[:, i, None] & others[None, :, j])
    return total


def squares(planes: np.ndarray) -> np.ndarray:
    """Squared length of each packed vector."""
    weights, total = plane_weights(planes.shape[1]), np.zeros(len(planes), np.int64)
    for i, wi in enumerate(weights):
        for j, wj in enumerate(weights):
            total += wi * wj * np.bitwise_count(planes[:, i] & planes[:, j])
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each packed vector, the smaller among equals, and the squared distance."""
    cluster, distance = np.zeros(len(planes), np.int32), np.zeros(len(planes), np.int64)
    lengths = squares(centroids)
    for a in range(0, len(planes), CHUNK):
        part = planes[a:a + CHUNK]
        apart = squares(part)[:, None] + lengths - 2 * dots(part, centroids)
        cluster[a:a + CHUNK] = apart.argmin(axis=1)
        distance[a:a + CHUNK] = apart.min(axis=1)
    return cluster, distance


def _unpacked(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, planes)


def _packed(vectors: DataFrame, planes: int) -> DataFrame:
    """(id, planes): the vectors as bytes of their bit planes."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(-1, WIDTH)
            rows = [row.tobytes() for row in pack(values, planes)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], ["id", "planes"])

    return saved(vectors.mapInArrow(convert, "id long, planes binary"), "bit-planes")


def _moved(packed: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """Centroids after one round: the floor of the mean of their vectors; those without vectors stay."""
    held = pack(centroids, planes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((len(held), WIDTH), np.int64), np.zeros(len(held), np.int64)
        for batch in batches:
            rows = _unpacked(batch.column("planes"), planes)
            cluster, _ = nearest(rows, held)
            for c in np.unique(cluster):
                mine = rows[cluster == c]
                total[c] += sums(mine)
                count[c] += len(mine)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": count[used], "total": total[used].tolist()}, arrow_schema(PARTS))

    parts = packed.select("planes").mapInArrow(add, PARTS)
    # Decimals: the sum of very many vectors may not fit a long.
    whole = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k].cast("decimal(20,0)")).alias(f"c{k}") for k in range(WIDTH)])
    moved = centroids.copy()
    for row in whole.collect():
        moved[row["cluster"]] = [int(row[f"c{k}"]) // row["n"] for k in range(WIDTH)]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector with 64 finite components.

    Other vectors take no part. The first centroids are the vectors whose
    seeded ids have the smallest hashes; rows of one id are ordered by their
    components, rows without an id come last. Fewer vectors than clusters give
    fewer clusters, an empty table an empty result. Components of more than
    2**27 after scaling raise a ValueError, as distances would not fit a long.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .filter((F.size("vector") == WIDTH) & finite)
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return kept.select(F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                           F.lit("").alias("centroid_sha256"))
    planes = 1 + max(int(np.floor(low * scale)) ^ -1 if low < 0 else 0, int(np.floor(high * scale)) if high > 0 else 0).bit_length()
    if planes > MOST_DIGITS:
        raise ValueError(f"components from {low} to {high} are too large for exact distances")
    whole = kept.withColumn("vector", F.transform("vector", lambda x: F.floor(x * float(scale))))
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64)
    packed = _packed(whole, planes)
    for _ in range(rounds):
        moved = _moved(packed, centroids, planes)
        if (moved == centroids).all():  # nothing would move in later rounds either
            break
        centroids = moved
    held = pack(centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_unpacked(batch.column("planes"), planes), held)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = saved(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = vectors.sparkSession.createDataFrame([(c, n, sum(inertia.values()), names[c]) for c, n in inertia.items()],
                                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
