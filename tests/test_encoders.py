"""Encoders that are saved for later accounts, and outputs with very many names."""

import os

from pyspark.sql import functions as F

from tripcast.operators import encoding
from tripcast.plans import features, users
from tests.tables import linked


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_new_values_change_no_other_account(spark, small, tmp_folder):
    folder, encoder = linked(small, f"{tmp_folder}/tables"), f"{tmp_folder}/encoder"
    features.save_encoder(spark, folder, encoder)
    before = rows(features.encode_later(spark, folder, encoder))
    test = spark.read.parquet(f"{small}/test_users.parquet")
    # Made-up browser whose short name is that of "Chrome Mobile", and which comes later in text order.
    new = test.limit(1).withColumn("id", F.lit("newaccount")).withColumn("first_browser", F.lit("Chrome Mozilla"))
    os.unlink(f"{folder}/test_users.parquet")
    test.unionByName(new).write.parquet(f"{folder}/test_users.parquet")
    after = rows(features.encode_later(spark, folder, encoder))
    added = {r for r in after if r[0] == "newaccount"}
    assert after - added == before and added and not any(f.startswith("first_chrome") for _, f, _ in added)
    known = {r.feature for r in spark.read.parquet(f"{encoder}/features").collect()}
    assert {f for _, f, _ in after} <= known


def test_wide_tables_in_groups_hold_every_key(spark, tmp_folder, monkeypatch):
    long = spark.createDataFrame([("a", f"n{k}", float(k)) for k in range(1, 6)] + [("b", "n1", 7.0)], "id string, feature string, value double")
    monkeypatch.setattr(encoding, "WIDE_COLUMNS", 2)
    encoding.write_wide(long, "id", f"{tmp_folder}/wide")
    tables = [spark.read.parquet(f"{tmp_folder}/wide/columns={k}") for k in range(3)]
    assert [t.columns for t in tables] == [["id", "n1", "n2"], ["id", "n3", "n4"], ["id", "n5"]]
    assert [rows(t) for t in tables] == [{("a", 1, 2), ("b", 7, 0)}, {("a", 3, 4), ("b", 0, 0)}, {("a", 5), ("b", 0)}]


def test_very_many_names(spark, monkeypatch):
    names = [f"n{k:06d}" for k in range(50_000)]
    long = spark.createDataFrame([(i, i % 3, names[(i * 7919 + j) % len(names)], float(j + 1)) for i in range(200) for j in range(5)],
                                 "id int, code int, feature string, value double")
    found = features.dense_vectors(long, "id", "code", names)
    sums = found.select("id", F.size("features").alias("n"), F.aggregate("features", F.lit(0.0), lambda a, x: a + x).alias("sum")).collect()
    assert len(sums) == 200 and all(r.n == 50_000 and r.sum == 15 for r in sums)
    assert found.where("id = 3").first().features[3 * 7919 + 2] == 3

    owners = spark.createDataFrame([("c", n, n, True) for n in names], "column string, value string, short_name string, wins boolean")
    dense = encoding.dense_indicators(spark.createDataFrame([("x", names[5]), ("y", None)], "id string, c string"), "id", owners, "c")
    assert dense.count() == 100_000 and [tuple(r) for r in dense.where("value = 1").collect()] == [("x", names[5], 1)]


def test_rows_that_grow_are_dealt_out_evenly(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = spark.createDataFrame([("c", n, n, True) for n in "xyz"], "column string, value string, short_name string, wins boolean")
    dense = encoding.dense_indicators(spark.range(800).coalesce(1).select("id", F.lit("x").alias("c")), "id", owners, "c")
    per_task = dense.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == tasks and max(r["count"] for r in per_task) <= 2 * 2_400 / tasks


def test_wide_rows_are_filled_in_by_many_tasks(spark):
    long = spark.range(800).coalesce(1).select("id", F.lit("n1").alias("feature"), F.lit(1.0).alias("value"))
    wide = encoding.to_wide(long, "id", ["n1", "n2"])
    assert wide.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows(wide) == {(k, 1, 0) for k in range(800)}


def test_accounts_are_not_gathered_by_value(spark, small):
    accounts = users.cleaned_accounts(spark, small)
    for found in (features.user_feature_rows(accounts), features.one_hot_users(spark, small), features.one_hot_column(spark, small)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        # The join is planned by the size of names that are written already.
        assert any("_names-" in file for file in found.inputFiles())
