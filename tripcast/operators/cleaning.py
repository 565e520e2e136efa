"""Null handling and outlier blanking."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inside_open(c, low: float, high: float) -> Column:
    """``c`` when strictly between ``low`` and ``high``; else null.

    The bounds themselves are outliers. NaN fails both comparisons'
    conjunction in Spark (NaN sorts above every number), so it is blanked too.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c > F.lit(low)) & (c < F.lit(high)) & ~F.isnan(c), c)


def clean_number(c, low: float, high: float, sentinel: float) -> Column:
    """Blank values outside (low, high), then replace missing ones with ``sentinel``."""
    return F.coalesce(inside_open(c, low, high), F.lit(sentinel).cast("double"))


def text_sentinel(c, sentinel: str) -> Column:
    """Missing text becomes ``sentinel``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(sentinel))


def fill_from(primary, fallback) -> Column:
    """``primary`` where present, else ``fallback`` (both the same type)."""
    return F.coalesce(primary, fallback)


def fill_text(df: DataFrame, columns: Iterable[str], value: str) -> DataFrame:
    """Replace nulls in the given text columns with ``value``; other columns unchanged."""
    columns = set(columns)
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def fill_numbers(df: DataFrame, columns: Iterable[str], value: float = 0.0) -> DataFrame:
    """Replace nulls in the given numeric columns with ``value``, in one projection."""
    columns = set(columns)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(value)).alias(c) if c in columns
                       else F.col(f"`{c}`") for c in df.columns])
