"""Jobs over the log of requests with their times: the way to a booking, what follows what, and
what is known one week after sign-up.

Some requests are logged twice, as equal rows, and one crawler account holds a
large share of the log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import dates, text
from tripcast.operators import encoding
from tripcast.plans import features as feature_plans
from tripcast.plans import users as user_plans
from tripcast.sources import tables as src

BOOKING_STEPS = ("search", "view_listing", "payment_form", "booking_request", "booking_confirm")
# Longest pause within a visit.
VISIT_GAP = timedelta(minutes=30)
FIRST_WEEK = timedelta(days=7)


def booking_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that reach each booking step in order of time, with the mean seconds from the step before.

    Each step needs only the earliest fitting request per account, a minimum
    that repeated rows do not change and that is taken before the shuffle.
    """
    log = src.timed_requests(spark, folder).where(F.col("user_id").isNotNull() & F.col("requested_at").isNotNull())
    reached = None
    for k, action in enumerate(BOOKING_STEPS, 1):
        made = log.where(F.col("action") == action).select("user_id", "requested_at")
        if reached is not None:
            before = F.col(f"at{k - 1}")
            made = made.join(reached.where(before.isNotNull()).select("user_id", before), "user_id").where(F.col("requested_at") >= before)
        first = made.groupBy("user_id").agg(F.min("requested_at").alias(f"at{k}"))
        reached = first if reached is None else reached.join(first, "user_id", "left")
    steps = range(1, len(BOOKING_STEPS) + 1)
    totals = reached.agg(*[F.count(f"at{k}").alias(f"n{k}") for k in steps],
                         *[F.avg(dates.seconds_between(f"at{k}", f"at{k - 1}")).alias(f"secs{k}") for k in steps if k > 1])
    rows = [F.struct(F.lit(k).alias("step"), F.lit(action).alias("action"), F.col(f"n{k}").alias("accounts"),
                     F.try_divide(F.col(f"n{k}").cast("double"), F.col("n1")).alias("share"),
                     (F.col(f"secs{k}") if k > 1 else F.lit(None).cast("double")).alias("avg_secs"))
            for k, action in zip(steps, BOOKING_STEPS)]
    return totals.select(F.inline(F.array(*rows)))


def action_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each action follows each other one within a visit, and after how many seconds.

    Requests are ordered per account and day, not per account, so that the
    crawler account is spread over many tasks. A day also sees the first
    minutes of the next one, where the follower of its last request may lie.
    """
    log = (src.timed_requests(spark, folder).where(F.col("user_id").isNotNull() & F.col("requested_at").isNotNull())
           .dropDuplicates(["request_id"])
           .select("user_id", "request_id", F.col("requested_at").alias("at"), F.coalesce("action", F.lit(schemas.NOT_PROVIDED)).alias("action")))
    day = F.to_date("at")
    seen = log.withColumn("day", F.explode(F.array_distinct(F.array(day, F.to_date(F.col("at") - F.lit(VISIT_GAP))))))
    following = F.lead(F.struct("at", "action")).over(Window.partitionBy("user_id", "day").orderBy("at", "request_id"))
    pairs = seen.withColumn("next", following).where(F.col("day") == day) \
        .withColumn("next", F.when(F.col("next.at") <= F.col("at") + F.lit(VISIT_GAP), F.col("next")))
    counts = pairs.groupBy("action", F.col("next.action").alias("next_action")).agg(
        F.count("*").alias("transitions"), F.avg(dates.seconds_between("next.at", "at")).alias("avg_secs"))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("action"))
    return counts.select("action", "next_action", "transitions", share.alias("share"), "avg_secs")


def first_week_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Features and label of every account as known one week after its creation.

    Accounts that booked before then are left out, and so is every request
    made or logged later. The crawler's requests meet its account as hourly
    sums.
    """
    rows = user_plans.account_rows(spark, folder)
    cutoff = user_plans.created_filled(rows) + F.lit(FIRST_WEEK)
    accounts = rows.select("id", F.col(schemas.LABEL).alias("label"), cutoff.alias("cutoff"),
                           dates.parse_date(F.col("date_first_booking"), "date_first_booking").alias("booked")) \
        .where(F.col("booked").isNull() | (F.col("booked") >= F.col("cutoff"))).drop("booked")
    name = text.full_name(F.lit("action"), text.slug(F.coalesce("action", F.lit(schemas.NOT_PROVIDED))))
    known = F.greatest("requested_at", "received_at")
    hour_of = lambda at: F.datediff(F.to_date(at), F.lit("2000-01-01").cast("date")) * 24 + F.hour(at)
    log = src.timed_requests(spark, folder).where(F.col("user_id").isNotNull() & F.col("requested_at").isNotNull()).dropDuplicates(["request_id"]) \
        .select(F.col("user_id").alias("id"), name.alias("feature"), F.to_date("requested_at").alias("day"), hour_of(known).alias("hour"),
                F.col("requested_at").alias("at"), known.alias("known"))
    sums = [F.count("*").alias("n"), F.max("at").alias("last")]
    ends = accounts.select("id", "cutoff", hour_of(F.col("cutoff")).alias("end"))
    # Whole hours before the cutoff meet the accounts as sums; single requests only in the cutoff's own hour.
    whole = log.groupBy("id", "feature", "day", "hour").agg(*sums).join(ends, "id").where("hour < end").select("id", "cutoff", "feature", "day", "n", "last")
    part = log.join(ends.withColumnRenamed("end", "hour"), ["id", "hour"]).where("known < cutoff").groupBy("id", "cutoff", "feature", "day").agg(*sums)
    daily = whole.unionByName(part)
    actions = daily.groupBy("id", "feature").agg(F.sum("n").cast("double").alias("value"))
    totals = daily.groupBy("id", "cutoff").agg(F.sum("n").alias("requests"), F.count_distinct("day").alias("active_days"), F.max("last").alias("last")) \
        .withColumn("hours_since_last", dates.seconds_between("cutoff", "last") / 3600)
    known = feature_plans.user_feature_rows(user_plans.cleaned_accounts(spark, folder)) \
        .unionByName(actions).unionByName(encoding.numeric_rows(totals, "id", ("requests", "active_days", "hours_since_last")))
    return known.join(accounts.select("id", "label"), "id").select("id", "label", "feature", "value")


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts of each sign-up week are still active in each week after sign-up.

    Only weeks that the log covers for every account of the cohort are listed.
    The log is reduced to one row per account and day before it meets the
    accounts, so repeated requests and the crawler weigh nothing.
    """
    log = src.timed_requests(spark, folder)
    first, last = log.agg(F.to_date(F.min("requested_at")), F.to_date(F.max("requested_at"))).first()
    rows = user_plans.account_rows(spark, folder)
    accounts = rows.select("id", F.to_date(user_plans.created_filled(rows)).alias("created")).withColumn("cohort", F.to_date(F.date_trunc("week", "created")))
    days = log.where(F.col("user_id").isNotNull() & F.col("requested_at").isNotNull()) \
        .select(F.col("user_id").alias("id"), F.to_date("requested_at").alias("day")).distinct()
    active = (days.join(accounts, "id").where("day >= created").select("id", "cohort", F.floor(F.datediff("day", "created") / 7).cast("int").alias("week"))
              .distinct().groupBy("cohort", "week").agg(F.count("*").alias("active")))
    # The last account of a cohort signs up 6 days after its Monday, and its week ends another 6 days later.
    complete = F.floor((F.datediff(F.lit(last).cast("date"), "cohort") - 12) / 7).cast("int")
    weeks = (accounts.where(F.col("cohort") >= F.lit(first).cast("date")).groupBy("cohort").agg(F.count("*").alias("accounts"))
             .where(complete >= 0).select("cohort", F.explode(F.sequence(F.lit(0), complete)).alias("week"), "accounts"))
    found = F.coalesce("active", F.lit(0))
    return weeks.join(active, ["cohort", "week"], "left").select("cohort", "week", "accounts", found.alias("active"), (found / F.col("accounts")).alias("share"))
