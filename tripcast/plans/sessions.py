"""Session-log jobs: device rankings, category counts and activity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import text
from tripcast.operators import activity, cleaning, encoding
from tripcast.plans import users as user_plans
from tripcast.session import fresh_path
from tripcast.sources import tables as src

PRIMARY_PREFIX = "prima_"
SECONDARY_PREFIX = "secon_"


def filled_sessions(sessions: DataFrame) -> DataFrame:
    """Missing user ids and counted values read as 'not provided'."""
    return cleaning.fill_text(sessions, ("user_id",) + schemas.COUNTED, schemas.NOT_PROVIDED)


def session_counts(sessions: DataFrame) -> DataFrame:
    """``(user_id, column, value, rows)`` over the counted columns, nulls as 'not provided'."""
    return encoding.category_counts(filled_sessions(sessions), "user_id", schemas.COUNTED)


def device_rank_rows(sessions: DataFrame) -> DataFrame:
    """Ranked devices (ties kept) of every user, rank 1 and 2."""
    return activity.ranked_devices(activity.device_totals(sessions))


def device_features(ranked: DataFrame) -> DataFrame:
    """``(user_id, feature, value)``: prima_/secon_ indicators and the two totals."""
    prefix = F.when(F.col("rank") == 1, F.lit(PRIMARY_PREFIX)).otherwise(F.lit(SECONDARY_PREFIX))
    name = F.concat(prefix, F.substring(text.slug(F.col("device_type")), 1, text.SHORT_SLUG_CHARS))
    secs_name = F.when(F.col("rank") == 1, F.lit("primary_secs")).otherwise(F.lit("secondary_secs"))
    rows = ranked.select("user_id", F.inline(F.array(
        F.struct(name.alias("feature"), F.lit(1.0).alias("value")),
        F.struct(secs_name.alias("feature"), F.col("total_secs").alias("value")))))
    return rows.groupBy("user_id", "feature").agg(F.max("value").alias("value"))


def features_from_aggregates(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Session features from the two additive aggregates they depend on.

    ``totals`` is ``(user_id, device_type, total_secs)`` and ``counts`` is
    ``(user_id, column, value, rows)``. Because both are sums, partial
    aggregates of separate batches can be added up and fed here, which is
    what the incremental feature table does.
    """
    devices = device_features(activity.ranked_devices(totals))
    named = encoding.count_features(counts, "user_id") \
        .select("user_id", "feature", F.col("count").cast("double").alias("value"))
    return devices.unionByName(named).where(F.col("value") != 0)


def session_feature_rows(sessions: DataFrame) -> DataFrame:
    """Long-form session features per user, zeros omitted."""
    return features_from_aggregates(activity.device_totals(sessions), session_counts(sessions))


# ---- named jobs -----------------------------------------------------------

def fill_session_text(spark: SparkSession, folder: str) -> DataFrame:
    """The session log with every missing text value, user id included, read as 'not provided'."""
    sessions = src.web_sessions(spark, folder)
    return cleaning.fill_text(sessions, schemas.SESSION_TEXT, schemas.NOT_PROVIDED)


def device_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total seconds per user and device, with the user's largest total on every row."""
    totals = activity.device_totals(src.web_sessions(spark, folder))
    return activity.with_user_max(totals).select("user_id", "device_type", "total_secs", "user_max_secs")


def primary_device(spark: SparkSession, folder: str) -> DataFrame:
    """Every device tied at a user's largest total seconds."""
    ranked = device_rank_rows(src.web_sessions(spark, folder))
    return ranked.where(F.col("rank") == 1).select(
        "user_id", F.col("device_type").alias("primary_device"), F.col("total_secs").alias("primary_secs"))


def secondary_device(spark: SparkSession, folder: str) -> DataFrame:
    """Every device tied at the largest total strictly below the user's primary total."""
    ranked = device_rank_rows(src.web_sessions(spark, folder))
    return ranked.where(F.col("rank") == 2).select(
        "user_id", F.col("device_type").alias("secondary_device"), F.col("total_secs").alias("secondary_secs"))


def device_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every primary paired with every secondary of the same user (p x s rows under ties).

    Both sides come from one ranked table that is already clustered by user,
    so the pairing join adds no shuffle of the log.
    """
    ranked = device_rank_rows(src.web_sessions(spark, folder))
    prim = ranked.where(F.col("rank") == 1).select(
        "user_id", F.col("device_type").alias("primary_device"), F.col("total_secs").alias("primary_secs"))
    sec = ranked.where(F.col("rank") == 2).select(
        "user_id", F.col("device_type").alias("secondary_device"), F.col("total_secs").alias("secondary_secs"))
    return prim.join(sec, on="user_id", how="full").select(
        "user_id", "primary_device", "primary_secs", "secondary_device", "secondary_secs")


def device_profile(sessions: DataFrame) -> DataFrame:
    """Per user: primary and secondary device, ties to the first name."""
    return activity.top_two_first(activity.device_totals(sessions))


def user_device_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned age plus most and second-most used device of every account."""
    acc = user_plans.cleaned_accounts(spark, folder).select("id", "age")
    prof = device_profile(src.web_sessions(spark, folder)).withColumnRenamed("user_id", "id")
    joined = acc.join(prof, on="id", how="left")
    return joined.select(
        "id", "age", "primary_device",
        F.coalesce("primary_secs", F.lit(0.0)).alias("primary_secs"),
        "secondary_device",
        F.coalesce("secondary_secs", F.lit(0.0)).alias("secondary_secs"),
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per user and value of action, action type and action detail."""
    return session_counts(src.web_sessions(spark, folder))


def count_encode_column(spark: SparkSession, folder: str, column: str = "action_type") -> DataFrame:
    """Per-user counts of one session column, named by the value's full slug."""
    sessions = cleaning.fill_text(src.web_sessions(spark, folder), ("user_id", column), schemas.NOT_PROVIDED)
    counts = encoding.category_counts(sessions, "user_id", [column])
    return encoding.count_features(counts, "user_id").select("user_id", "feature", "count")


def session_features(spark: SparkSession, folder: str, wide_out: str | None = None,
                     write_wide: bool = True) -> DataFrame:
    """Long-form session features; also writes the wide table (one column per name)."""
    long = session_feature_rows(src.web_sessions(spark, folder))
    if write_wide:
        # Written once: the name list, the wide table and the caller all read it back.
        path = fresh_path(spark, "session_feature_rows")
        long.write.mode("overwrite").parquet(path)
        long = spark.read.parquet(path)
        encoding.write_wide(long, "user_id", wide_out or fresh_path(spark, "session_features_wide"))
    return long


def session_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows, distinct actions and devices, seconds and exact repeats.

    Only repeats need whole rows: these are reduced to distinct ones and then
    counted per user. All else is summed per user as the log is read; a user's
    distinct actions and devices are few, so they travel as sets.
    """
    sessions = src.web_sessions(spark, folder).where(F.col("user_id").isNotNull())
    different = sessions.distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("different_rows"))
    users = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("action")).cast("bigint").alias("distinct_actions"),
        F.size(F.collect_set("device_type")).cast("bigint").alias("distinct_devices"),
        F.coalesce(F.sum("secs_elapsed"), F.lit(0.0)).alias("total_secs"),
        F.count_if(F.col("secs_elapsed").isNull()).alias("null_secs"))
    return users.join(different, "user_id").select(
        "user_id", "rows", "distinct_actions", "distinct_devices", "total_secs", "null_secs",
        (F.col("rows") - F.col("different_rows")).alias("repeated_rows"))


def device_usage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per device type: users, rows, seconds and share of all seconds, in one pass.

    The grand total is a window over the per-device aggregate (a handful of
    rows), not a second scan of the log.
    """
    sessions = src.web_sessions(spark, folder)
    per = sessions.groupBy("device_type").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("secs_elapsed"), F.lit(0.0)).alias("total_secs"))
    everything = F.sum("total_secs").over(Window.partitionBy())
    share = F.when(everything == 0, F.lit(0.0)).otherwise(F.col("total_secs") / everything)
    return per.select("device_type", "users", "rows", "total_secs", share.alias("secs_share"))


def top_actions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent actions; a top-k (per-task heaps), not a full sort."""
    sessions = src.web_sessions(spark, folder).where(F.col("action").isNotNull())
    per = sessions.groupBy("action").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("user_id").alias("users"))
    order = [F.col("rows").desc(), F.col("action").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "action", "rows", "users")


def heavy_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rows, their share of the log and whether they are accounts.

    Rows are counted per user id with the null id as one group; the total
    (for the share) is a scalar subquery over that same aggregate, whose
    shuffle Spark reuses, and the top ``k`` is taken with per-task heaps, so
    no step gathers all users in one task.
    """
    sessions = src.web_sessions(spark, folder)
    per = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    everything = per.select(F.sum("rows")).scalar()
    order = [F.col("rows").desc(), F.col("user_id").asc()]
    top = per.where(F.col("user_id").isNotNull()).orderBy(*order).limit(k).withColumn("_all", everything)
    train, test = user_plans.load_users(spark, folder)
    known = train.select(F.col("id").alias("user_id")).unionByName(test.select(F.col("id").alias("user_id")))
    # Semi join from the k-row table: only matching ids are kept, one flag per user.
    found = top.select("user_id").join(known, on="user_id", how="left_semi").withColumn("in_users", F.lit(True))
    flagged = top.join(found, on="user_id", how="left")
    return flagged.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "rows",
        (F.col("rows") / F.col("_all")).alias("share"),
        F.coalesce("in_users", F.lit(False)).alias("in_users"))
