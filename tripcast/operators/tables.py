"""Stacking, column housekeeping and id-based splits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union all by column name; duplicates stay, absent columns become null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns that must exist; a missing one is an error."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns {missing}")
    return df.drop(*columns)


def drop_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def align_columns(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None,
                  fill=0) -> DataFrame:
    """Select exactly ``columns`` in order: extras dropped, missing ones added as ``fill``."""
    types = types or {}
    out = []
    for name in columns:
        if name in df.columns:
            out.append(F.col(f"`{name}`"))
        else:
            out.append(F.lit(fill).cast(types.get(name, "double")).alias(name))
    return df.select(*out)


def with_ids_in(df: DataFrame, ids: DataFrame, key: str, ids_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``ids`` (left semi join, null keys never match)."""
    ids_key = ids_key or key
    return df.join(ids.select(F.col(ids_key).alias(key)), on=key, how="left_semi")


def without_ids_in(df: DataFrame, ids: DataFrame, key: str, ids_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``ids`` (left anti join)."""
    ids_key = ids_key or key
    return df.join(ids.select(F.col(ids_key).alias(key)), on=key, how="left_anti")


def accounts(train: DataFrame, test: DataFrame, key: str = "id") -> DataFrame:
    """One row per account: every training row, plus test rows with an unseen id.

    An id in both tables counts as training. Columns absent from the test
    table (the label) are null on test rows.
    """
    return union_by_name(train, without_ids_in(test, train, key))
