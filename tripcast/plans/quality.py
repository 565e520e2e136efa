"""Data-quality reports: rule violations, null profiles and orphan rows.

Rule counts are computed in one aggregation per table (a conditional count
per rule), so each table is scanned once however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripcast import schemas
from tripcast.operators import activity
from tripcast.plans import users as user_plans
from tripcast.session import fresh_path
from tripcast.sources import tables as src

KNOWN_LABELS = ("NDF", "other")
LONG_DETAIL_CHARS = 100

USER_RULES = ("missing_created", "missing_age", "implausible_age", "active_after_created",
              "booking_before_created", "missing_tracked", "shared_id", "bad_label")
SESSION_RULES = ("null_user", "orphan_user", "null_action", "null_device", "null_secs",
                 "long_detail", "repeated")


def _rule_rows(counts: DataFrame, rules, prefix_cols) -> DataFrame:
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in rules]
    return counts.select(*prefix_cols, F.inline(F.array(*entries)))


def _user_rule_counts(df: DataFrame, other_ids: DataFrame, codes: DataFrame | None) -> DataFrame:
    flagged = df.join(other_ids.distinct().withColumn("_shared", F.lit(True)), on="id", how="left")
    if codes is not None:
        flagged = flagged.join(codes.select(F.col("country_destination").alias("_code"))
                                                    .distinct().withColumn("_known", F.lit(True)),
                               flagged[schemas.LABEL] == F.col("_code"), how="left")
        label = F.col(schemas.LABEL)
        bad = ~(label.isNotNull() & (label.isin(*KNOWN_LABELS) | F.col("_known").isNotNull()))
    else:
        bad = F.lit(False)
    created = F.try_to_date("date_account_created", "yyyy-MM-dd")
    active = F.try_to_date(F.col("timestamp_first_active").cast("string"), "yyyyMMddHHmmss")
    booked = F.try_to_date("date_first_booking", "yyyy-MM-dd")
    valid_age = (F.col("age") > user_plans.AGE_LOW) & (F.col("age") < user_plans.AGE_HIGH)
    rules = {
        "missing_created": F.col("date_account_created").isNull(),
        "missing_age": F.col("age").isNull(),
        "implausible_age": F.col("age").isNotNull() & ~valid_age,
        "active_after_created": active > created,
        "booking_before_created": booked < created,
        "missing_tracked": F.col("first_affiliate_tracked").isNull(),
        "shared_id": F.col("_shared").isNotNull(),
        "bad_label": bad,
    }
    return flagged.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])


def user_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each account data rule, per export."""
    train, test = user_plans.load_users(spark, folder)
    codes = src.countries(spark, folder)
    a = _rule_rows(_user_rule_counts(train, test.select("id"), codes), USER_RULES, [F.lit("train_users").alias("table")])
    b = _rule_rows(_user_rule_counts(test, train.select("id"), None), USER_RULES, [F.lit("test_users").alias("table")])
    return a.unionByName(b)


def users_quality_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rule violations per user export; written as a report table and read back."""
    path = out or fresh_path(spark, "users_quality_report")
    user_rule_counts(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def session_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, rows)`` per non-null session user id (partial-aggregated)."""
    sessions = src.web_sessions(spark, folder)
    return sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))


def orphan_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Session user ids matching no account, with their row counts.

    The log is reduced to one row per user id before the anti join, so the
    join never sees the log's hot accounts as skewed keys.
    """
    train, test = user_plans.load_users(spark, folder)
    known = train.select(F.col("id").alias("user_id")).unionByName(test.select(F.col("id").alias("user_id")))
    return session_user_rows(spark, folder).join(known, on="user_id", how="left_anti")


def orphan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session user ids that match no account, with their row counts."""
    return orphan_user_rows(spark, folder).select("user_id", "rows")


def sessions_quality_check(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rule counts over the log; rows with no account (null or orphan id) are quarantined.

    Most rules are counted as the log is read. Only repeats need whole rows,
    which are shuffled once, to count the distinct ones. The orphan ids are
    written first: their real size decides how the log is joined to them.
    """
    sessions = src.web_sessions(spark, folder)
    path = fresh_path(spark, "orphan_users")
    orphan_user_rows(spark, folder).write.parquet(path)
    orphans = spark.read.parquet(path)
    counts = sessions.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("action").isNull()).alias("null_action"),
        F.count_if(F.col("device_type").isNull()).alias("null_device"),
        F.count_if(F.col("secs_elapsed").isNull()).alias("null_secs"),
        F.count_if(F.length("action_detail") > LONG_DETAIL_CHARS).alias("long_detail"),
    ).crossJoin(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_user"))) \
        .crossJoin(sessions.distinct().agg(F.count(F.lit(1)).alias("_different"))) \
        .withColumn("repeated", F.col("_all") - F.col("_different"))
    report = _rule_rows(counts, SESSION_RULES, ["_all"]).select(
        "rule", "rows",
        F.when(F.col("_all") == 0, F.lit(0.0)).otherwise(F.col("rows") / F.col("_all")).alias("share"))

    null_rows = sessions.where(F.col("user_id").isNull()).withColumn("rule", F.lit("null_user"))
    orphan_log = sessions.join(orphans.select("user_id"), on="user_id", how="left_semi") \
        .withColumn("rule", F.lit("orphan_user"))
    null_rows.unionByName(orphan_log).write.mode("overwrite") \
        .parquet(quarantine or fresh_path(spark, "sessions_quarantine"))
    return report


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """``(table, column, rows, nulls, share)`` for every column, in one scan."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def is_null(c):
        return F.col(c).isNull() | F.isnan(c) if c in floating else F.col(c).isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.when(is_null(c), 1)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    long = counts.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
    return long.select(F.lit(table).alias("table"), "column", "rows", "nulls",
                       F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("nulls") / F.col("rows")).alias("share"))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of every column of the three growing tables."""
    parts = [null_counts(src.read_table(spark, folder, t), t) for t in ("train_users", "test_users", "web_sessions")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_session_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole session rows with the number of copies of each."""
    return activity.whole_row_copies(src.web_sessions(spark, folder))


# ---- approximate summaries --------------------------------------------------

QUANTILE_ACCURACY = 10_000  # rank error about 1/accuracy of the group's row count
DISTINCT_RSD = 0.01
FREQUENT_SHARE = 0.01


def secs_elapsed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of durations per device type."""
    sessions = src.web_sessions(spark, folder).where(
        F.col("device_type").isNotNull() & F.col("secs_elapsed").isNotNull())
    q = F.percentile_approx("secs_elapsed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = sessions.groupBy("device_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return per.select("device_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def distinct_users_per_action_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per action (HyperLogLog++)."""
    sessions = src.web_sessions(spark, folder).where(F.col("action").isNotNull() & F.col("user_id").isNotNull())
    return sessions.groupBy("action").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"))


def frequent_actions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Actions with at least 1% of rows, in one pass.

    A grouped count with map-side combine is exact and costs one shuffle of
    (tasks x distinct actions) rows; the threshold is a scalar subquery over
    the same aggregate, whose shuffle Spark reuses, so the log is read once.
    """
    sessions = src.web_sessions(spark, folder).where(F.col("action").isNotNull())
    per = sessions.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    total = per.select(F.sum("rows")).scalar()
    return per.where(F.col("rows") >= F.lit(FREQUENT_SHARE) * total).select("action", "rows")
