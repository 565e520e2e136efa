"""How accounts to be scored differ from training accounts, and booking rates as features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.operators import encoding
from tripcast.operators import folds as fold_ops
from tripcast.plans import features as feature_plans
from tripcast.plans import users as user_plans
from tripcast.plans.analytics import NO_BOOKING
from tripcast.sources import tables as src

FOLDS = 3


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: mean over training and over scoring accounts, and the largest gap between their distributions.

    Accounts are counted per distinct value first. Accounts without a row for
    a feature have the value 0, whose count is what the others leave.
    """
    train, test = user_plans.load_users(spark, folder)
    accounts = train.select("id", F.lit(True).alias("known")) \
        .unionByName(test.select("id").join(train.select("id"), "id", "left_anti").withColumn("known", F.lit(False)))
    known, unseen = accounts.agg(F.count_if("known"), F.count_if(~F.col("known"))).first()
    users_long, sess_long = feature_plans.feature_sets(spark, folder)
    held = users_long.unionByName(sess_long).join(accounts, "id", "left").groupBy("feature", F.col("value").cast("double").alias("value")) \
        .agg(F.count_if("known").alias("train"), F.count_if(~F.col("known")).alias("score"))
    held = feature_plans.materialise(spark, held, "feature_values")
    absent = held.groupBy("feature").agg((F.lit(known) - F.sum("train")).alias("train"), (F.lit(unseen) - F.sum("score")).alias("score")) \
        .withColumn("value", F.lit(0.0))
    upto = Window.partitionBy("feature").orderBy("value")
    share = {side: F.try_divide(F.sum(side).over(upto).cast("double"), F.lit(n)) for side, n in (("train", known), ("score", unseen))}
    gaps = held.unionByName(absent).withColumn("gap", F.abs(share["train"] - share["score"]))
    return gaps.groupBy("feature").agg(F.try_divide(F.sum(F.col("value") * F.col("train")), F.lit(known)).alias("train_mean"),
                                       F.try_divide(F.sum(F.col("value") * F.col("score")), F.lit(unseen)).alias("score_mean"),
                                       F.max("gap").alias("distance"))


def booking_rate_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed booking rate of the other accounts with the same value, per account and attribute.

    A training account is compared with the other folds only, so its own
    label never enters its feature.
    """
    folds = fold_ops.stratified_folds(src.train_users(spark, folder), "id", schemas.LABEL, FOLDS) \
        .select("id", "fold", (F.col(schemas.LABEL) != NO_BOOKING).alias("has_booked"))
    pairs = encoding.unpivot_categories(user_plans.cleaned_accounts(spark, folder), "id", schemas.CATEGORICAL).join(folds, "id", "left")
    per_fold = [(F.count_if(F.col("fold") == k), F.count_if((F.col("fold") == k) & F.col("has_booked"))) for k in range(FOLDS)]
    counts = pairs.where(F.col("fold").isNotNull()).groupBy(F.col("column").alias("attribute"), F.col("value").alias("held")) \
        .agg(F.array(*[n for n, _ in per_fold]).alias("n"), F.array(*[b for _, b in per_fold]).alias("b"))
    # Written first: its real size decides how the accounts, most of which share a few values, are joined to it.
    counts = feature_plans.materialise(spark, counts, "booking_counts")

    def others(column: str):
        every = F.aggregate(column, F.lit(0).cast("bigint"), lambda total, n: total + n)
        return F.coalesce(every, F.lit(0)) - F.coalesce(F.get(column, "fold"), F.lit(0))

    same = (F.col("column") == F.col("attribute")) & F.col("value").eqNullSafe(F.col("held"))
    return pairs.join(counts, same, "left").select("id", F.col("column").alias("attribute"), others("n").alias("matches"), others("b").alias("booked")) \
        .withColumn("rate", (F.col("booked") + 1) / (F.col("matches") + 2))
