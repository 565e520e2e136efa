"""Laws the jobs promise, checked on the small and odd tables."""

from pyspark.sql import functions as F
from tripcast.plans import analytics, baselines, features, quality, sessions, users
from tripcast.sources import tables as src


def test_counts_sum_to_each_users_rows(spark, odd):
    counts = sessions.category_counts(spark, odd)
    per = counts.groupBy("user_id", "column").agg(F.sum("rows").alias("n"))
    raw = src.web_sessions(spark, odd).select(F.coalesce("user_id", F.lit("not provided")).alias("user_id")) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("m"))
    bad = per.join(raw, "user_id").where(F.col("n") != F.col("m"))
    assert bad.count() == 0
    assert per.select("column").distinct().count() == 3


def test_at_most_ten_indicators_per_account(spark, odd):
    ones = features.one_hot_users(spark, odd)
    assert ones.groupBy("id").count().where("count > 10").count() == 0
    dense = features.one_hot_column(spark, odd)
    assert dense.groupBy("id").agg(F.sum("value").alias("s")).where("s > 1").count() == 0


def test_primary_beats_secondary(spark, odd):
    pairs = sessions.device_pairs(spark, odd).where(F.col("secondary_secs").isNotNull())
    assert pairs.where(F.col("secondary_secs") >= F.col("primary_secs")).count() == 0
    totals = sessions.device_totals(spark, odd)
    assert totals.where(F.col("total_secs") > F.col("user_max_secs")).count() == 0


def test_split_is_disjoint_and_complete(spark, odd):
    train = {r[0] for r in src.train_users(spark, odd).select("id").collect()}
    train_rows = users.train_rows(spark, odd).collect()
    test_rows = users.test_rows(spark, odd).collect()
    stacked = users.union_users(spark, odd).count()
    assert len(train_rows) + len(test_rows) == stacked
    assert all(r["id"] in train for r in train_rows) and not any(r["id"] in train for r in test_rows)


def test_shares_sum_to_one(spark, odd):
    assert baselines.fold_accuracy(spark, odd).count() == 4
    mix = analytics.destination_by_signup_segment(spark, odd).groupBy("signup_method", "signup_app") \
        .agg(F.sum("share").alias("s"))
    assert mix.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    share = quality.column_null_profile(spark, odd).where("share < 0 or share > 1")
    assert share.count() == 0


def test_approximate_summaries_within_bounds(spark, odd):
    sess = src.web_sessions(spark, odd)
    exact = {r[0]: r[1] for r in sess.where("action is not null and user_id is not null").groupBy("action")
             .agg(F.count_distinct("user_id")).collect()}
    for r in quality.distinct_users_per_action_approx(spark, odd).collect():
        n = exact[r["action"]]
        assert abs(r["users"] - n) <= (0.05 * n if n >= 1000 else 50)
    n = sess.where("action is not null").count()
    rows = {r[0]: r[1] for r in sess.where("action is not null").groupBy("action").count().collect()}
    got = {r["action"]: r["rows"] for r in quality.frequent_actions_approx(spark, odd).collect()}
    assert {a for a, c in rows.items() if c >= 0.01 * n} <= set(got)
    assert not any(rows[a] < 0.009 * n for a in got)
    durations = sess.where("device_type is not null and secs_elapsed is not null")
    for r in quality.secs_elapsed_quantiles(spark, odd).collect():
        values = sorted(x[0] for x in durations.where(F.col("device_type") == r["device_type"])
                        .select("secs_elapsed").collect())
        m = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * m - 1 <= q * m <= hi + 0.01 * m + 1
