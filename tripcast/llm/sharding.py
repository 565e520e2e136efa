"""Placing rows on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table (a start and a step derived from its name). The shards take turns, each
claiming its next free slot, until the table is full. All shards then hold
equally many slots, give or take one, and adding or removing a shard moves few
of the others' slots. A row's place is one lookup: hash of the key, modulo the
table size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import unused

TABLE_SIZE = 65_537  # prime


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it. ``size`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    nexts = [_number(f"start {s}") % size for s in shards]
    steps = [_number(f"step {s}") % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for k, step in enumerate(steps):
            slot = nexts[k]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot], nexts[k] = k, (slot + step) % size
            free -= 1
            if not free:
                break
    return table


def assign_shards(df: DataFrame, shards: Sequence[str], key: str = "doc_id", shard_col: str = "shard",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with the name of each row's shard in ``shard_col``, which replaces a column of that name.

    Rows with equal keys, null ones included, go to the same shard; a unique
    key therefore spreads any hot source evenly. The broadcast table always
    has ``size`` rows, so the large side is never shuffled.
    """
    spark = df.sparkSession
    place = unused("_slot", df)
    table = spark.createDataFrame(list(enumerate(shards[k] for k in fill_table(shards, size))),
                                  f"{place} int, `{shard_col}` string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return df.drop(shard_col).withColumn(place, slot).join(F.broadcast(table), place).drop(place)
