"""Building blocks on small hand-made frames."""

import math

import pytest
from pyspark.sql import functions as F

from tripcast.functions import dates, text
from tripcast.operators import cleaning, encoding, tables


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("x", "US")], "id string, label string")
    b = spark.createDataFrame([("y",), ("x",)], "id string")
    rows = sorted((tuple(r) for r in tables.union_by_name(a, b).collect()), key=lambda r: (r[0], r[1] or ""))
    assert rows == [("x", None), ("x", "US"), ("y", None)]


def test_drop_and_align(spark):
    df = spark.createDataFrame([(1, 2.0, "a")], "k int, v double, extra string")
    with pytest.raises(ValueError):
        tables.drop_columns(df, ["missing"])
    assert tables.drop_if_present(df, ["extra", "missing"]).columns == ["k", "v"]
    aligned = tables.align_columns(df, ["v", "new", "k"], types={"new": "int"})
    assert aligned.columns == ["v", "new", "k"] and tuple(aligned.first()) == (2.0, 0, 1)


def test_fill_numbers_only_touches_listed_columns(spark):
    df = spark.createDataFrame([(None, None, None)], "a double, b double, c string")
    assert tuple(cleaning.fill_numbers(df, ["a"], 0.0).first()) == (0.0, None, None)


def test_open_interval_blanks_bounds_and_nan(spark):
    df = spark.createDataFrame([(15.0,), (15.5,), (90.0,), (float("nan"),), (None,)], "age double")
    got = [r[0] for r in df.select(cleaning.clean_number("age", 15, 90, -1)).collect()]
    assert got == [-1.0, 15.5, -1.0, -1.0, -1.0]


def test_slug_and_names(spark):
    df = spark.createDataFrame([("Android App Unknown Phone/Tablet",), ("-unknown-",), (None,)], "v string")
    out = df.select(text.slug("v").alias("s"), text.short_name(F.lit("first_device_type"), text.slug("v")).alias("n"),
                    text.full_name(F.lit("action"), text.slug("v")).alias("f")).collect()
    assert [tuple(r) for r in out] == [
        ("android_app_unknown_phone_tablet", "first_android_ap", "action_android_app_unknown_phone_tablet"),
        ("unknown", "first_unknown", "action_unknown"),
        ("nan", "first_nan", "action_nan")]


def test_floor_days_rounds_toward_minus_infinity(spark):
    df = spark.createDataFrame([("2014-01-06 00:00:00", "2014-01-06 14:30:00"),
                                ("2014-01-07 00:00:00", "2014-01-06 00:00:00")], "a string, b string") \
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [tuple(r) for r in df.select(dates.floor_days("a", "b"), dates.floor_days("b", "a")).collect()]
    assert got == [(-1, 0), (1, -1)]


def test_capital_sigma_is_lowered_by_itself(spark):
    df = spark.createDataFrame([("\u039f\u0394\u039f\u03a3",)], "v string")
    assert df.select(text.slug("v")).first()[0] == "\u03bf\u03b4\u03bf\u03c3"


def test_wide_output_keeps_every_name(spark, tmp_folder):
    names = [f"n{k:05d}" for k in range(2_300)]
    long = spark.createDataFrame([("a", n, 1.0) for n in names] + [("b", "n00000", 2.0)], "id string, feature string, value double")
    encoding.write_wide(long, "id", tmp_folder)
    tables = [spark.read.parquet(f"{tmp_folder}/columns={k}") for k in range(3)]
    assert [c for t in tables for c in t.columns if c != "id"] == names
    assert tables[0].filter("id = 'b'").first()["n00000"] == 2.0
