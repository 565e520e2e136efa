"""Per-user device ranking and activity summaries over the session log.

Everything aggregates before it ranks or joins: the log is reduced to one row
per (user, device) with map-side partial aggregation first, so a crawler
account owning a large share of the rows collapses to a handful of partial
sums per task and never reaches a window or join as a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_totals(sessions: DataFrame, user: str = "user_id", device: str = "device_type",
                  secs: str = "secs_elapsed") -> DataFrame:
    """``(user, device, total_secs)``: rows with a null user or device are ignored;
    a device's total sums its durations with nulls as 0 (all-null gives 0)."""
    known = sessions.where(F.col(user).isNotNull() & F.col(device).isNotNull())
    return known.groupBy(user, device).agg(
        F.coalesce(F.sum(secs), F.lit(0.0)).cast("double").alias("total_secs"))


def with_user_max(totals: DataFrame, user: str = "user_id") -> DataFrame:
    """Add ``user_max_secs``, the user's largest device total, on every row."""
    return totals.withColumn("user_max_secs", F.max("total_secs").over(Window.partitionBy(user)))


def ranked_devices(totals: DataFrame, user: str = "user_id", device: str = "device_type",
                   depth: int = 2) -> DataFrame:
    """Devices at the user's ``depth`` largest distinct totals, ties all kept.

    ``rank`` 1 is every device at the largest total, 2 every device at the
    largest total strictly below it. ``dense_rank <= depth`` plans as a
    window group limit, so per-user candidates are cut before the full window.
    """
    order = Window.partitionBy(user).orderBy(F.col("total_secs").desc())
    return (totals.withColumn("rank", F.dense_rank().over(order))
            .where(F.col("rank") <= depth))


def top_two_first(totals: DataFrame, user: str = "user_id", device: str = "device_type") -> DataFrame:
    """One row per user: primary and secondary device, ties to the first name in binary order.

    Secondary is the device at the largest total strictly below the primary
    total; null with 0 seconds when there is none.
    """
    ranked = ranked_devices(totals, user, device)
    first = F.col("rank") == 1
    second = F.col("rank") == 2
    return ranked.groupBy(user).agg(
        F.min(F.when(first, F.col(device))).alias("primary_device"),
        F.max(F.when(first, F.col("total_secs"))).alias("primary_secs"),
        F.min(F.when(second, F.col(device))).alias("secondary_device"),
        F.coalesce(F.max(F.when(second, F.col("total_secs"))), F.lit(0.0)).alias("secondary_secs"),
    )


def whole_row_copies(sessions: DataFrame) -> DataFrame:
    """Distinct whole rows (nulls equal) with ``copies``, the number of input rows equal to each."""
    return sessions.groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("copies"))
