"""Sign-ups per day of first activity, counted as account exports stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripcast.sources.keyed import VersionedTable

# Columns every account export has; training and scoring files both carry them.
EXPORT_SCHEMA = StructType([StructField("id", StringType()), StructField("timestamp_first_active", LongType())])


def daily_signups(stream: DataFrame) -> DataFrame:
    """Running count per calendar day of first activity. No watermark: a row
    arriving any time later still updates its day, and state is one row per day."""
    day = F.to_date(F.col("timestamp_first_active").cast("string"), "yyyyMMddHHmmss")
    return stream.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("accounts"))


def run_daily_signups(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stream the landing folder's exports; merge changed day counts into the day table.

    Update mode emits the new totals of the days a batch touched; each batch
    writes version ``b + 1`` of the table from the newest version before it,
    so a replayed batch rewrites the same version.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionedTable(spark, out)

    def handle(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        old = table.read_before(batch_id + 1)
        new = updates if old is None else old.join(updates.select("day"), on="day", how="left_anti").unionByName(updates)
        table.commit_as(new.select("day", "accounts"), batch_id + 1)
        updates.unpersist()

    query = (daily_signups(reader.parquet(landing)).writeStream.outputMode("update")
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed day table."""
    df = VersionedTable(spark, out).read()
    if df is None:
        return spark.createDataFrame([], "day date, accounts bigint")
    return df
