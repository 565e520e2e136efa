"""Groups of accounts that do the same things on the site."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.session import fresh_path
from tripcast.sources import tables as src

SEGMENTS = 8
# Accounts that may end up nearer to another segment's mean than to their own, as a share of all.
SETTLED = 0.005
ROUNDS = 200


def _distance_rows(profiles: pd.Series, centres: Sequence[Sequence[float]]) -> np.ndarray:
    return ((np.stack(profiles.to_numpy())[:, None] - np.asarray(centres)) ** 2).sum(axis=2)


# Centres travel with the function, not in the plan, so every round runs the code that the first one compiled.
def _nearest(profile: str, centres: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest centre, the smaller one of equals."""
    def number(profiles: pd.Series) -> pd.Series:
        return pd.Series(_distance_rows(profiles, centres).argmin(axis=1) if len(profiles) else [], dtype="int32")

    return F.pandas_udf(number, "int")(profile)


def _squared_distance(profile: str, centres: Sequence[Sequence[float]], segment: str | None = None) -> Column:
    """Squared distance to the centre of ``segment``, or to the nearest one."""
    def least(profiles: pd.Series) -> pd.Series:
        return pd.Series(_distance_rows(profiles, centres).min(axis=1) if len(profiles) else [], dtype=float)

    def own(profiles: pd.Series, segments: pd.Series) -> pd.Series:
        return pd.Series(_distance_rows(profiles, centres)[np.arange(len(profiles)), segments] if len(profiles) else [], dtype=float)

    return F.pandas_udf(least, "double")(profile) if segment is None else F.pandas_udf(own, "double")(profile, segment)


def spread_out(profiles: DataFrame, k: int) -> list[list[float]]:
    """``k`` different profiles: the commonest one, then always that farthest from those chosen (fewer if there are fewer)."""
    chosen = [profiles.orderBy(F.desc("accounts"), "profile").first()["profile"]]
    while len(chosen) < k:
        far = profiles.select("profile", _squared_distance("profile", chosen).alias("d")).orderBy(F.desc("d"), "profile").first()
        if far["d"] == 0:
            break
        chosen.append(far["profile"])
    return chosen


def segment_centres(profiles: DataFrame, k: int) -> tuple[list[list[float]], list[list[float]]]:
    """Centres that assign every profile, and the mean profile of the accounts so assigned, by segment.

    ``profiles`` has each different ``profile`` once, with its number of
    ``accounts``. Centres move to their accounts' mean until hardly any account
    is nearer to another mean. One that loses all accounts starts anew at the
    profile farthest from its centre.
    """
    size = len(profiles.first()["profile"])
    centres, before = spread_out(profiles, k), None
    for _ in range(ROUNDS):
        moved = F.lit(True) if before is None else F.col("segment") != _nearest("profile", before)
        sums = [F.sum(F.get("profile", F.lit(i)) * F.col("accounts")).alias(f"s{i}") for i in range(size)]
        found = {r["segment"]: r for r in profiles.withColumn("segment", _nearest("profile", centres)).groupBy("segment")
                 .agg(F.sum("accounts").alias("n"), F.sum(F.when(moved, F.col("accounts")).otherwise(0)).alias("moved"), *sums).collect()}
        if before is not None and len(found) == len(centres) and sum(r["moved"] for r in found.values()) <= SETTLED * sum(r["n"] for r in found.values()):
            break
        means = [[found[c][f"s{i}"] / found[c]["n"] for i in range(size)] if c in found else None for c in range(len(centres))]
        for c in (c for c, m in enumerate(means) if m is None):
            held = [m for m in means if m]
            means[c] = profiles.select("profile", _squared_distance("profile", held).alias("d")).orderBy(F.desc("d"), "profile").first()["profile"]
        before, centres = centres, means
    return before, centres


def account_segments(spark: SparkSession, folder: str, segments: int = SEGMENTS) -> DataFrame:
    """Segment of every account in the session log, by the share of its rows with each action type, and the distance to the segment's mean.

    The log is counted per account and action type before anything else, and
    accounts with equal profiles are moved as one. Action types are named by
    the site's own code, so there are few of them.
    """
    log = src.web_sessions(spark, folder).where(F.col("user_id").isNotNull())
    counted = log.groupBy("user_id", F.coalesce("action_type", F.lit(schemas.NOT_PROVIDED)).alias("kind")).agg(F.count("*").alias("n"))
    path = fresh_path(spark, "account-actions")
    counted.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("kind", "n"))).alias("held"), F.sum("n").alias("total")).write.parquet(path)
    accounts = spark.read.parquet(path)
    kinds = sorted(r[0] for r in accounts.select(F.explode(F.map_keys("held"))).distinct().collect())
    if not kinds:
        return spark.createDataFrame([], "user_id string, segment int, distance double")
    share = lambda kind: F.coalesce(F.try_element_at("held", F.lit(kind)), F.lit(0)) / F.col("total")
    accounts = accounts.select("user_id", F.array(*[share(x) for x in kinds]).alias("profile"))
    profiles = accounts.groupBy("profile").agg(F.count("*").alias("accounts")).persist()
    assigning, means = segment_centres(profiles, segments)
    profiles.unpersist()
    placed = accounts.withColumn("segment", _nearest("profile", assigning))
    return placed.select("user_id", "segment", F.sqrt(_squared_distance("profile", means, "segment")).alias("distance"))
