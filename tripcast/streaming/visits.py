"""Visits of every account, kept up to date while its requests arrive late, out of order or twice.

Every micro-batch merges its requests into the visits that are still open and
writes four tables under its batch id: visits that have become final, visits
still open, requests that came too late, and the requests seen lately. A batch
is worked out from the tables of the batch before it alone, so one that is
repeated after a stop rewrites its own tables and counts nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.plans.requests import VISIT_GAP
from tripcast.sources.keyed import BatchLog, VersionedTable

# A request logged later than this after it was made belongs to no visit.
LATEST = timedelta(hours=48)
OPEN = "user_id string, start timestamp_ntz, end timestamp_ntz, requests bigint, actions array<string>"
VISITS = "user_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, requests bigint, actions bigint"


def request_stretches(requests: DataFrame) -> DataFrame:
    """Requests summed per account and half hour, which one visit always covers.

    A crawler's requests thus meet as partial sums, never as raw rows.
    """
    at = F.col("requested_at")
    return requests.groupBy("user_id", F.to_date(at), F.hour(at), F.minute(at) >= 30).agg(
        F.min(at).alias("start"), F.max(at).alias("end"), F.count("*").alias("requests"), F.collect_set("action").alias("actions")) \
        .select("user_id", "start", "end", "requests", "actions")


def joined_stretches(stretches: DataFrame) -> DataFrame:
    """Stretches of an account that lie at most ``VISIT_GAP`` apart made one."""
    before = Window.partitionBy("user_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached + F.lit(VISIT_GAP), F.lit(True)).cast("int")
    return stretches.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("user_id", "visit").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("requests").alias("requests"),
                                         F.array_distinct(F.flatten(F.collect_list("actions"))).alias("actions")).drop("visit")


class VisitTable:
    """The tables of the visit stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.open, self.seen = VersionedTable(spark, f"{path}/open"), VersionedTable(spark, f"{path}/seen")
        self.final, self.late = BatchLog(spark, f"{path}/final"), BatchLog(spark, f"{path}/late")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch. Later batches must hold no request that was logged before all of this one's."""
        version = batch_id + 1
        rows = batch.where("user_id is not null and requested_at is not null").dropDuplicates(["request_id"])
        seen = self.seen.read_before(version)
        fresh = (rows if seen is None else rows.join(seen, "request_id", "left_anti")).persist()
        known = fresh.select("request_id", "received_at")
        known = known if seen is None else known.unionByName(seen)
        newest = known.agg(F.max("received_at")).first()[0]
        if newest is None:
            fresh.unpersist()
            return
        oldest = F.lit(newest - LATEST)
        late = F.col("received_at") > F.col("requested_at") + F.lit(LATEST)
        self.late.write(fresh.where(late), batch_id)
        state, added = self.open.read_before(version), request_stretches(fresh.where(~late))
        merged = joined_stretches(added if state is None else state.unionByName(added)).persist()
        # No later request in time can be made before ``oldest``, so none reaches a visit that ended a gap earlier.
        over = F.col("end") < oldest - F.lit(VISIT_GAP)
        self.final.write(_visits(merged.where(over)), batch_id)
        self.seen.commit_as(known.where(F.col("received_at") >= oldest), version)
        self.open.commit_as(merged.where(~over), version)  # last: readers go by it
        merged.unpersist()
        fresh.unpersist()

    def current(self) -> DataFrame:
        """All visits so far, open ones included."""
        version = self.open.latest()
        if version is None:
            return self.spark.createDataFrame([], VISITS)
        return self.final.read(VISITS, upto=version - 1).unionByName(_visits(self.open.read(version)))

    def too_late(self) -> DataFrame:
        """Requests that came too late to belong to a visit."""
        rows = self.late.read(schemas.TIMED_REQUESTS)
        return self.spark.createDataFrame([], schemas.TIMED_REQUESTS) if rows is None else rows


def _visits(stretches: DataFrame) -> DataFrame:
    size: Column = F.size("actions").cast("long")
    return stretches.select("user_id", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "requests", size.alias("actions"))


def run_visits(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Take in all request files that have landed since the last run."""
    query = spark.readStream.schema(schemas.TIMED_REQUESTS).parquet(landing).writeStream \
        .foreachBatch(VisitTable(spark, out).apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
