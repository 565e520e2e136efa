"""Label coding, folds and non-learned predictors with their scores.

The stand-in predictors (label shares within a segment) give every model a
floor to beat and exercise the scoring path -- folds, accuracy, log loss,
top-k and the CSV sink -- without training anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.operators import folds as fold_ops
from tripcast.operators import ranking
from tripcast.plans import features as feature_plans
from tripcast.session import fresh_path
from tripcast.sources import csv as csv_io
from tripcast.sources import tables as src

LABEL = schemas.LABEL
FOLDS = 3
LOSS_FLOOR = 1e-15


def scoring_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose id is not in training."""
    train, test = src.train_users(spark, folder), src.test_users(spark, folder)
    return test.join(train.select("id"), on="id", how="left_anti")


def all_labels(train: DataFrame) -> Column:
    """Scalar subquery: every distinct label, sorted (code order)."""
    return train.select(F.sort_array(F.collect_set(LABEL))).scalar()


def segment_scores(train: DataFrame, segment: str) -> DataFrame:
    """``(segment, scores, n)``: per segment value, a label->row-count map and its row total."""
    counts = train.groupBy(segment, LABEL).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(segment).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(LABEL), F.col("_c")))).alias("scores"),
        F.sum("_c").alias("n"))


def baseline_ranking(spark: SparkSession, folder: str, k: int = 5, segment: str = "signup_app") -> DataFrame:
    """Labels ranked by share among training rows of the same segment, per scoring account.

    The ranking is computed once per distinct segment value of the scoring
    accounts, then joined back to them on that value.
    """
    train = src.train_users(spark, folder)
    scoring = scoring_accounts(spark, folder)
    labels = all_labels(train)
    seg = segment_scores(train, segment)
    shares = F.transform_values("scores", lambda _, c: c / F.col("n"))
    # The label list enters as a column first: subqueries may not sit inside lambdas.
    per_segment = scoring.select(segment).distinct().join(seg, on=segment, how="left") \
        .select(segment, "scores", "n", labels.alias("_labels")).select(
        segment, ranking.top_k_labels(F.coalesce(shares, F.create_map().cast("map<string,double>")),
                                      F.col("_labels"), k).alias("_top"))
    # One row per segment value: broadcast (after a size check) so the common values do not skew a shuffle.
    ranked = scoring.select("id", segment).join(per_segment, on=segment, how="inner") \
        .select("id", F.posexplode("_top").alias("_pos", "_e"))
    return ranked.select("id", (F.col("_pos") + 1).alias("rank"), F.col("_e.label").alias("country"),
                         F.col("_e.p").cast("double").alias("probability"))


def baseline_top5(spark: SparkSession, folder: str) -> DataFrame:
    """Five best destinations per scoring account by share within its sign-up app."""
    return baseline_ranking(spark, folder, k=5)


def top5_with_destination_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline top five with each destination's distance and language (null for non-countries)."""
    facts = src.countries(spark, folder).select(
        F.col("country_destination").alias("country"), "distance_km", "destination_language")
    return baseline_top5(spark, folder).join(facts, on="country", how="left").select(
        "id", "rank", "country", "distance_km", "destination_language")


def submission_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the ranked baseline as ``id,country`` CSV (overwriting) and read it back."""
    path = path or fresh_path(spark, "submission")
    csv_io.write_ranked_csv(baseline_top5(spark, folder), path)
    return csv_io.read_ranked_csv(spark, path)


def top_k_classes(spark: SparkSession, folder: str, k: int = 3, segment: str = "first_device_type") -> DataFrame:
    """Top-k of a per-account probability array indexed by label code.

    The stand-in array holds, for each code, the share of training rows of the
    account's segment with that label.
    """
    train = src.train_users(spark, folder)
    codes = feature_plans.label_code_table(train).select("code", "label")
    labels = all_labels(train)
    seg = segment_scores(train, segment)
    probs = F.transform("_labels", lambda l: F.coalesce(F.col("scores")[l] / F.col("n"), F.lit(0.0)).cast("double"))
    arrays = scoring_accounts(spark, folder).select("id", segment).join(seg, on=segment, how="left") \
        .select("id", "scores", "n", labels.alias("_labels")).select("id", probs.alias("probability"))
    ranked = ranking.explode_ranked(arrays, ["id"], ranking.top_k_entries(F.col("probability"), k))
    return ranked.join(codes, on="code", how="inner").select("id", "rank", "code", "label", "probability")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three folds per label, contiguous blocks in id order."""
    train = src.train_users(spark, folder)
    return fold_ops.stratified_folds(train, "id", LABEL, FOLDS).withColumnRenamed(LABEL, "label")


def hashed_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three folds from a hash of the id alone."""
    train = src.train_users(spark, folder)
    return fold_ops.hashed_folds(train, "id", LABEL, FOLDS).withColumnRenamed(LABEL, "label")


def majority_class_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of always predicting the most common label (ties to the first in binary order)."""
    train = src.train_users(spark, folder)
    counts = train.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("accounts"))
    best = counts.orderBy(F.col("accounts").desc(), F.col("label").asc()).limit(1)
    total = train.select(F.count(F.lit(1))).scalar()
    return best.select("label", "accounts", total.alias("total"), (F.col("accounts") / total).alias("accuracy"))


def _fold_segment_counts(spark: SparkSession, folder: str, segment: str):
    """Folded accounts and, per (fold, segment, label), the count over the *other* folds.

    The other-fold count is the all-fold count minus the fold's own count; the
    fold list is expanded by a generator on the small count table.
    """
    train = src.train_users(spark, folder)
    folds = fold_ops.stratified_folds(train, "id", LABEL, FOLDS)
    accounts = folds.join(train.select("id", segment), on="id", how="inner")
    own = accounts.groupBy("fold", segment, LABEL).agg(F.count(F.lit(1)).alias("_own"))
    totals = accounts.groupBy(segment, LABEL).agg(F.count(F.lit(1)).alias("_all"))
    expanded = totals.select(segment, LABEL, "_all", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("fold"))
    other = expanded.join(own, on=["fold", segment, LABEL], how="left").select(
        "fold", segment, LABEL, (F.col("_all") - F.coalesce("_own", F.lit(0))).alias("other"))
    return accounts, other


def fold_accuracy(spark: SparkSession, folder: str, segment: str = "signup_app") -> DataFrame:
    """Per-fold accuracy of the segment-majority stand-in, plus the unweighted mean."""
    accounts, other = _fold_segment_counts(spark, folder, segment)
    best = F.max(F.struct(F.col("other"), F.col(LABEL)))
    seg_pred = other.where(F.col("other") > 0).groupBy("fold", segment).agg(best.alias("_b")) \
        .select("fold", segment, F.col(f"_b.{LABEL}").alias("_seg_pred"))
    fold_pred = other.groupBy("fold", LABEL).agg(F.sum("other").alias("other")).where(F.col("other") > 0) \
        .groupBy("fold").agg(best.alias("_b")).select("fold", F.col(f"_b.{LABEL}").alias("_fold_pred"))
    scored = accounts.join(seg_pred, on=["fold", segment], how="left") \
        .join(fold_pred, on="fold", how="left")
    correct = (F.coalesce("_seg_pred", "_fold_pred") == F.col(LABEL)).cast("int")
    per_fold = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("accounts"),
                                         F.coalesce(F.sum(correct), F.lit(0)).cast("bigint").alias("correct"))
    per_fold = per_fold.withColumn("accuracy", F.col("correct") / F.col("accounts"))
    overall = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.sum("accounts").alias("accounts"),
                           F.sum("correct").alias("correct"), F.avg("accuracy").alias("accuracy"))
    return per_fold.select("fold", "accounts", "correct", "accuracy").unionByName(overall)


def multiclass_log_loss(spark: SparkSession, folder: str, segment: str = "signup_app") -> DataFrame:
    """Per-fold log loss of add-one smoothed segment shares, floored at 1e-15."""
    accounts, other = _fold_segment_counts(spark, folder, segment)
    train = src.train_users(spark, folder)
    k = train.select(F.count_distinct(LABEL)).scalar()
    seg_n = other.groupBy("fold", segment).agg(F.sum("other").alias("_n"))
    scored = accounts.join(other, on=["fold", segment, LABEL], how="left") \
        .join(seg_n, on=["fold", segment], how="left")
    p = (F.coalesce("other", F.lit(0)) + F.lit(1)) / (F.coalesce("_n", F.lit(0)) + k)
    losses = scored.select("fold", (-F.log(F.greatest(p, F.lit(LOSS_FLOOR)))).alias("_loss"))
    per_fold = losses.groupBy("fold").agg(F.count(F.lit(1)).alias("accounts"), F.avg("_loss").alias("log_loss"))
    overall = losses.agg(F.lit(None).cast("int").alias("fold"), F.count(F.lit(1)).alias("accounts"),
                         F.avg("_loss").alias("log_loss"))
    return per_fold.unionByName(overall)


def baseline_ndcg5(spark: SparkSession, folder: str, segment: str = "signup_app", k: int = 5) -> DataFrame:
    """NDCG@5 of the segment-share ranking on the stratified folds.

    Each held-out account's labels are ranked by their count among
    other-fold accounts of the same segment (ties to the later label, zero
    counts last); the account scores 1/log2(1 + position) when its label is in
    the first five, else 0. One row per fold and a null-fold row over all
    accounts. With a single relevant label, NDCG equals this discounted gain.
    """
    accounts, other = _fold_segment_counts(spark, folder, segment)
    labels = all_labels(src.train_users(spark, folder))
    per = other.groupBy("fold", segment).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(LABEL), F.col("other")))).alias("scores"))
    order = F.transform(
        F.sort_array(F.transform("_labels", lambda l: F.struct(F.coalesce(F.col("scores")[l], F.lit(0)).alias("c"),
                                                               l.alias("label"))), asc=False),
        lambda s: s["label"])
    ranked = per.select("fold", segment, "scores", labels.alias("_labels")).select("fold", segment, order.alias("_order"))
    pos = F.array_position(F.col("_order"), F.col(LABEL))
    gain = F.when((pos >= 1) & (pos <= k), F.lit(1.0) / F.log2(pos + F.lit(1))).otherwise(F.lit(0.0))
    gains = accounts.join(ranked, on=["fold", segment], how="inner").select("fold", gain.alias("_g"))
    per_fold = gains.groupBy("fold").agg(F.count(F.lit(1)).alias("accounts"), F.avg("_g").alias("ndcg5"))
    overall = gains.agg(F.lit(None).cast("int").alias("fold"), F.count(F.lit(1)).alias("accounts"),
                        F.avg("_g").alias("ndcg5"))
    return per_fold.unionByName(overall)
