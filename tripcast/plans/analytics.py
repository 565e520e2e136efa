"""Descriptive jobs over the account exports and the lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import dates
from tripcast.operators import cleaning
from tripcast.plans import sessions as session_plans
from tripcast.plans import users as user_plans
from tripcast.sources import tables as src

LABEL = schemas.LABEL
NO_BOOKING = "NDF"
# Width in years of every age band of the population table, and the index of
# the last, open-ended band ('100+').
BAND_YEARS = 5
LAST_BAND = 20


def mix(df: DataFrame, group: list[str], label: str = LABEL) -> DataFrame:
    """Rows per group and label, with the label's share of its group.

    The share's denominator is a window over the aggregated table, which is
    already clustered by the group keys it partitions on.
    """
    counts = df.groupBy(*group, F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("accounts"))
    total = F.sum("accounts").over(Window.partitionBy(*group))
    return counts.withColumn("share", F.col("accounts") / total)


def destination_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Training accounts per destination label and each label's share."""
    train = src.train_users(spark, folder)
    counts = train.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("accounts"))
    return counts.select("label", "accounts",
                         (F.col("accounts") / F.sum("accounts").over(Window.partitionBy())).alias("share"))


def booking_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of training accounts that booked, per month (yyyy-MM) of account creation."""
    train = src.train_users(spark, folder)
    month = F.date_format(user_plans.created_filled(train), "yyyy-MM")
    booked = F.sum(F.when(F.col(LABEL) != NO_BOOKING, 1).otherwise(0))
    per = train.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("accounts"), booked.alias("booked"))
    return per.withColumn("booked", F.col("booked").cast("bigint")) \
        .withColumn("rate", F.col("booked") / F.col("accounts"))


def booking_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from creation to first booking per destination, negative leads counted."""
    train = src.train_users(spark, folder).where(
        F.col("date_first_booking").isNotNull() & F.col("date_account_created").isNotNull())
    lead = F.datediff(F.to_date("date_first_booking", "yyyy-MM-dd"), F.to_date("date_account_created", "yyyy-MM-dd"))
    return train.select(F.col(LABEL).alias("label"), lead.alias("lead")).groupBy("label").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.min("lead").alias("min_days"),
        F.max("lead").alias("max_days"),
        F.avg("lead").alias("avg_days"),
        F.count(F.when(F.col("lead") < 0, 1)).alias("negative"),
    )


def age_profile_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Age statistics per destination over plausible ages, with missing and implausible ages counted."""
    train = src.train_users(spark, folder)
    valid = cleaning.inside_open("age", user_plans.AGE_LOW, user_plans.AGE_HIGH)
    return train.select(F.col(LABEL).alias("label"), "age", valid.alias("valid")).groupBy("label").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("valid").alias("valid_ages"),
        F.avg("valid").alias("avg_age"),
        F.min("valid").alias("min_age"),
        F.max("valid").alias("max_age"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("missing_age"),
        F.count(F.when(F.col("age").isNotNull() & F.col("valid").isNull(), 1)).alias("implausible_age"),
    )


def destination_by_signup_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Destination mix per sign-up method and app among training accounts."""
    return mix(src.train_users(spark, folder), ["signup_method", "signup_app"]).select(
        "signup_method", "signup_app", "label", "accounts", "share")


def language_destination_share(spark: SparkSession, folder: str) -> DataFrame:
    """Destination mix per account language; a missing language is its own group."""
    return mix(src.train_users(spark, folder), ["language"]).select("language", "label", "accounts", "share")


def device_destination_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Destination mix per primary session device (ties to the first name; null without sessions)."""
    train = src.train_users(spark, folder).select("id", LABEL)
    prof = session_plans.device_profile(src.web_sessions(spark, folder)) \
        .select(F.col("user_id").alias("id"), "primary_device")
    joined = train.join(prof, on="id", how="left")
    return mix(joined, ["primary_device"]).select("primary_device", "label", "accounts", "share")


def band_of_bucket(bucket: Column) -> Column:
    """Numeric order of an age band: '0-4' is 0, '5-9' is 1, ..., '100+' is 20."""
    low = F.regexp_extract(bucket, r"^(\d+)", 1).cast("int")
    return (low / F.lit(BAND_YEARS)).cast("int")


def country_population_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Population per destination, sex and age band, with band order and share of the sex total."""
    bkts = src.age_gender_bkts(spark, folder)
    total = F.sum("population_in_thousands").over(Window.partitionBy("country_destination", "gender"))
    return bkts.select(
        "country_destination", "gender", "age_bucket", band_of_bucket(F.col("age_bucket")).alias("band"),
        "population_in_thousands", (F.col("population_in_thousands") / total).alias("share"))


def age_gender_population_features(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each destination's same-sex population in the account's age band.

    The band is computed from the age, so accounts meet the population table
    on an equality key (band, sex) instead of a range condition.
    """
    acc = user_plans.account_rows(spark, folder)
    valid = cleaning.inside_open("age", user_plans.AGE_LOW, user_plans.AGE_HIGH)
    people = acc.where(valid.isNotNull() & F.col("gender").isin("MALE", "FEMALE")).select(
        "id", F.lower("gender").alias("sex"),
        F.least((F.floor("age") / F.lit(BAND_YEARS)).cast("int"), F.lit(LAST_BAND)).alias("band"))
    bkts = src.age_gender_bkts(spark, folder)
    total = F.sum("population_in_thousands").over(Window.partitionBy("country_destination", "gender"))
    pop = bkts.select(
        F.lower("gender").alias("sex"), band_of_bucket(F.col("age_bucket")).alias("band"),
        "country_destination", "age_bucket", "population_in_thousands",
        (F.col("population_in_thousands") / total).alias("share"))
    return people.join(pop, on=["sex", "band"], how="inner").select(
        "id", "country_destination", "age_bucket", "population_in_thousands", "share")


def signup_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts created per day, training and test rows counted apart."""
    stacked = user_plans.stacked_users(spark, folder, source_flag=True)
    day = F.to_date(user_plans.created_filled(stacked))
    return stacked.groupBy(day.alias("day")).agg(
        F.count(F.when(F.col("from_train"), 1)).alias("train_accounts"),
        F.count(F.when(~F.col("from_train"), 1)).alias("test_accounts"))


def session_user_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with any session rows, per source table and creation year."""
    stacked = user_plans.stacked_users(spark, folder, source_flag=True)
    seen = src.web_sessions(spark, folder).where(F.col("user_id").isNotNull()) \
        .select(F.col("user_id").alias("id")).distinct().withColumn("_seen", F.lit(1))
    rows = stacked.select(
        F.when(F.col("from_train"), F.lit("train")).otherwise(F.lit("test")).alias("source"),
        F.year(user_plans.created_filled(stacked)).alias("year"), "id").join(seen, on="id", how="left")
    return rows.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("_seen").alias("with_sessions")) \
        .withColumn("coverage", F.col("with_sessions") / F.col("accounts"))


def action_booking_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per session action: training accounts that used it, how many of them booked, and the lift.

    ``booked_share`` is the share of those accounts whose label is not 'NDF';
    ``lift`` divides it by the share among all training accounts, so values
    above 1 mark actions that go with booking. The log is first reduced to
    distinct (user, action) pairs, then joined to the accounts on the user.
    """
    train = src.train_users(spark, folder).select(
        "id", F.when(F.col(LABEL) != NO_BOOKING, 1).otherwise(0).alias("_booked"))
    overall = train.select(F.avg("_booked")).scalar()
    pairs = src.web_sessions(spark, folder).where(F.col("user_id").isNotNull() & F.col("action").isNotNull()) \
        .groupBy(F.col("user_id").alias("id"), "action").agg(F.count(F.lit(1)).alias("_rows"))
    per = pairs.join(train, on="id", how="inner").groupBy("action").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_booked").cast("bigint").alias("booked"))
    share = F.col("booked") / F.col("users")
    return per.select("action", "users", "booked", share.alias("booked_share"),
                      F.when(overall > 0, share / overall).alias("lift"))


def booking_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accounts that have booked by each day after sign-up, per sign-up app.

    Accounts without a booking count for as long as they were watched, so newer
    ones do not lower the share (the product-limit estimate). Accounts are
    counted per app and day first; the running figures are taken over those counts.
    """
    train = src.train_users(spark, folder)
    rows = train.select("signup_app", F.to_date(user_plans.created_filled(train)).alias("created"),
                        F.to_date(dates.parse_date(F.col("date_first_booking"), "date_first_booking")).alias("booked"))
    end = F.lit(rows.agg(F.max("booked")).first()[0]).cast("date")
    counts = (rows.where((F.col("created") <= end) & (F.col("booked").isNull() | (F.col("booked") >= F.col("created"))))
              .groupBy("signup_app", F.datediff(F.coalesce("booked", end), "created").alias("day"))
              .agg(F.count("*").alias("n"), F.count("booked").alias("booked")))
    app = Window.partitionBy("signup_app")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(app.orderBy(F.desc("day")))).where("booked > 0")
    still_waiting = F.product(1 - F.col("booked") / F.col("at_risk")).over(app.orderBy("day"))
    return at_risk.select("signup_app", "day", "at_risk", "booked", (1 - still_waiting).alias("booked_share"))
