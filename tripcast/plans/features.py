"""Feature jobs: vocabularies, indicator encodings, user and session feature
sets, and the training and scoring matrices built from them.

Feature sets are long form ``(key, feature, value)`` with zeros omitted.
Wide tables and dense vectors are derived from them on an explicit,
size-checked list of names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import dates, text
from tripcast.operators import encoding
from tripcast.plans import sessions as session_plans
from tripcast.plans import users as user_plans
from tripcast.session import fresh_path
from tripcast.sources import tables as src

# Numeric user features in the order they are listed.
CALENDAR_FEATURES = (
    "day_account_created", "month_account_created", "quarter_account_created", "year_account_created",
    "hour_first_active", "day_first_active", "month_first_active", "quarter_first_active",
    "year_first_active",
)
DEVICE_COLUMNS = ("primary_device", "secondary_device")
# Values of dense vectors that a task fills at once.
DENSE_CELLS = 4_000_000


def category_pairs(accounts: DataFrame) -> DataFrame:
    """``(id, column, pos, value)`` for the ten categorical attributes of cleaned accounts."""
    return encoding.unpivot_categories(accounts, "id", schemas.CATEGORICAL)


def user_vocabulary(accounts: DataFrame) -> DataFrame:
    """Distinct (column, value) pairs of the ten attributes with names and counts."""
    return encoding.vocabulary(category_pairs(accounts))


def winning_names(accounts: DataFrame) -> DataFrame:
    """(column, value, short_name, wins): which attribute value of these accounts owns each indicator name."""
    return encoding.name_owners(user_vocabulary(accounts)).where("wins").select("column", "value", "short_name", "wins")


def written_names(accounts: DataFrame) -> DataFrame:
    """``winning_names``, written first: their real size decides how the accounts, most of which share a few values, are joined to them."""
    return materialise(accounts.sparkSession, winning_names(accounts), "feature_names")


def user_feature_rows(accounts: DataFrame, variant: bool = False, owners: DataFrame | None = None) -> DataFrame:
    """Long-form user features of cleaned accounts.

    Indicators named by owner of each short name, age, nine calendar parts and
    a floored day gap. The variant form (accounts with sessions) uses the day
    of month of first activity and the gap from creation to first activity.
    ``owners`` are the ``winning_names`` of other accounts, such as those that
    a model learnt from; by default the names are those of the accounts
    themselves.
    """
    owners = written_names(accounts) if owners is None else owners
    indicators = encoding.indicator_rows(category_pairs(accounts), owners, "id").withColumn("value", F.lit(1.0))

    created, active = F.col("date_account_created"), F.col("timestamp_first_active")
    numeric = accounts.select(
        "id", "age",
        dates.weekday(created).alias("day_account_created"),
        F.month(created).alias("month_account_created"),
        F.quarter(created).alias("quarter_account_created"),
        F.year(created).alias("year_account_created"),
        F.hour(active).alias("hour_first_active"),
        (F.dayofmonth(active) if variant else dates.weekday(active)).alias("day_first_active"),
        F.month(active).alias("month_first_active"),
        F.quarter(active).alias("quarter_first_active"),
        F.year(active).alias("year_first_active"),
        (dates.floor_days(active, created).alias("days_first_activity_after_creation") if variant
         else dates.floor_days(created, active).alias("created_less_active")),
    )
    gap = "days_first_activity_after_creation" if variant else "created_less_active"
    numbers = encoding.numeric_rows(numeric, "id", ("age",) + CALENDAR_FEATURES + (gap,))
    return indicators.unionByName(numbers)


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work folder and read it back.

    Jobs that use one feature set several times (name list, wide table,
    matrices) then re-read a compact Parquet table instead of re-running
    the plan that built it; it also cuts the lineage for recovery.
    """
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- named jobs -----------------------------------------------------------

def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute value with its slug, short and full feature names and account count."""
    vocab = user_vocabulary(user_plans.cleaned_accounts(spark, folder))
    return vocab.select("column", "value", "slug", "short_name", "full_name", "accounts")


def one_hot_column(spark: SparkSession, folder: str, column: str = "first_browser") -> DataFrame:
    """Dense 0/1 indicators of one attribute: a row per account and short name."""
    acc = user_plans.cleaned_accounts(spark, folder)
    pairs = encoding.unpivot_categories(acc, "id", [column])
    owners = materialise(spark, encoding.name_owners(encoding.vocabulary(pairs)), "column_names")
    return encoding.dense_indicators(acc, "id", owners, column)


def one_hot_users(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators equal to 1 of all ten attributes, one vocabulary over both exports."""
    acc = user_plans.cleaned_accounts(spark, folder)
    return encoding.indicator_rows(category_pairs(acc), written_names(acc), "id")


def device_vocabulary(sessions: DataFrame) -> DataFrame:
    """Names the session device indicators can take: ('prima_' | 'secon_') + 10 slug chars."""
    devices = sessions.where(F.col("device_type").isNotNull()).select(F.col("device_type").alias("value")).distinct()
    base = len(schemas.CATEGORICAL)
    rows = [devices.select(F.lit(col).alias("column"), F.lit(base + i).alias("pos"), "value",
                           text.prefixed_short(col[:text.SHORT_COLUMN_CHARS] + "_", text.slug(F.col("value")))
                           .alias("short_name"))
            for i, col in enumerate(DEVICE_COLUMNS)]
    return rows[0].unionByName(rows[1])


def feature_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every short name produced by two or more (column, value) pairs, and its owner."""
    vocab = user_vocabulary(user_plans.cleaned_accounts(spark, folder)).select("column", "pos", "value", "short_name")
    names = vocab.unionByName(device_vocabulary(src.web_sessions(spark, folder)))
    owners = encoding.name_owners(names)
    shared = owners.groupBy("short_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return owners.join(shared.select("short_name"), on="short_name", how="left_semi").select(
        F.col("short_name").alias("feature"), "column", "value", "wins")


def user_features(spark: SparkSession, folder: str, wide_out: str | None = None,
                  write_wide: bool = True) -> DataFrame:
    """Long-form user features of every account; also writes the wide table."""
    long = user_feature_rows(user_plans.cleaned_accounts(spark, folder))
    if write_wide:
        long = materialise(spark, long, "user_features")
        encoding.write_wide(long, "id", wide_out or fresh_path(spark, "user_features_wide"))
    return long


def active_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Variant user features plus session features of accounts that have session rows."""
    acc = user_plans.cleaned_accounts(spark, folder)
    sessions = src.web_sessions(spark, folder)
    seen = sessions.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    active = acc.join(seen, on="id", how="left_semi")
    users_long = user_feature_rows(active, variant=True, owners=written_names(acc))
    sess_long = session_plans.session_feature_rows(sessions).withColumnRenamed("user_id", "id") \
        .join(active.select("id"), on="id", how="left_semi")
    return users_long.unionByName(sess_long)


def feature_sets(spark: SparkSession, folder: str, owners: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """User features of every account and session features of every session user, each written once."""
    users_long = user_feature_rows(user_plans.cleaned_accounts(spark, folder), owners=owners)
    sess_long = session_plans.session_feature_rows(src.web_sessions(spark, folder)).withColumnRenamed("user_id", "id")
    return materialise(spark, users_long, "user_feature_rows"), materialise(spark, sess_long, "session_feature_rows")


def feature_list(users_long: DataFrame, sess_long: DataFrame) -> DataFrame:
    """Every name either feature set gives any key: the shared matrix column list."""
    return users_long.select("feature").unionByName(sess_long.select("feature")).distinct()


def _rows_of(keys: DataFrame, users_long: DataFrame, sess_long: DataFrame) -> DataFrame:
    u = users_long.join(keys, on="id", how="inner")
    s = sess_long.join(keys, on="id", how="inner")
    return u.unionByName(s)


def _labelled(train: DataFrame, sets: tuple[DataFrame, DataFrame]) -> DataFrame:
    return _rows_of(train.select("id", F.col(schemas.LABEL).alias("label")), *sets).select("id", "label", "feature", "value")


def _to_score(train: DataFrame, test: DataFrame, sets: tuple[DataFrame, DataFrame]) -> DataFrame:
    return _rows_of(test.select("id").join(train.select("id"), on="id", how="left_anti"), *sets).select("id", "feature", "value")


def training_matrix(spark: SparkSession, folder: str, owners: DataFrame | None = None) -> DataFrame:
    """Long-form features and label of every training account."""
    return _labelled(src.train_users(spark, folder), feature_sets(spark, folder, owners))


def scoring_matrix(spark: SparkSession, folder: str, owners: DataFrame | None = None) -> DataFrame:
    """Long-form features of every scoring account (test rows with an unseen id), named like the training matrix.

    With the saved ``owners`` of a model, a name means what it meant when the model learnt it.
    """
    return _to_score(*user_plans.load_users(spark, folder), feature_sets(spark, folder, owners))


def save_encoder(spark: SparkSession, folder: str, path: str) -> None:
    """Save what training accounts alone tell: ``owners`` of the indicator names, and the ``features`` that any of them has."""
    trained = src.train_users(spark, folder).select("id").distinct()
    accounts = user_plans.cleaned_accounts(spark, folder).join(trained, "id", "left_semi")
    winning_names(accounts).write.parquet(f"{path}/owners")
    users_long = user_feature_rows(accounts, owners=spark.read.parquet(f"{path}/owners"))
    sess_long = session_plans.session_feature_rows(_requests_of(spark, folder, trained))
    users_long.select("feature", "value").unionByName(sess_long.select("feature", "value")).where("value <> 0") \
        .select("feature").distinct().write.parquet(f"{path}/features")


def _requests_of(spark: SparkSession, folder: str, accounts: DataFrame) -> DataFrame:
    return src.web_sessions(spark, folder).join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def encode_later(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Model rows of the accounts that are not in training, from the encoder saved at ``path``.

    Values that no training account had give no feature, so new accounts
    change neither the names nor each other's rows.
    """
    train, test = user_plans.load_users(spark, folder)
    later = test.select("id").distinct().join(train.select("id"), "id", "left_anti")
    accounts = user_plans.cleaned_accounts(spark, folder).join(later, "id", "left_semi")
    users_long = user_feature_rows(accounts, owners=spark.read.parquet(f"{path}/owners"))
    sess_long = session_plans.session_feature_rows(_requests_of(spark, folder, later)).withColumnRenamed("user_id", "id")
    return users_long.unionByName(sess_long.select("id", "feature", "value")).where("value <> 0") \
        .join(spark.read.parquet(f"{path}/features"), "feature", "left_semi").select("id", "feature", "value")


def later_accounts_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of the accounts to be scored, encoded by what was saved from the training accounts."""
    path = fresh_path(spark, "encoder")
    save_encoder(spark, folder, path)
    return encode_later(spark, folder, path)


def both_matrices(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The training and the scoring matrix from one computation of the feature sets."""
    train, test = user_plans.load_users(spark, folder)
    sets = feature_sets(spark, folder)
    return _labelled(train, sets), _to_score(train, test, sets)


def label_code_table(train: DataFrame) -> DataFrame:
    """``(label, code, accounts)``: codes 0..K-1 in binary text order of the labels."""
    from pyspark.sql import Window
    counts = train.groupBy(F.col(schemas.LABEL).alias("label")).agg(F.count(F.lit(1)).alias("accounts"))
    # K rows only: one small ordered window.
    return counts.select("label", (F.row_number().over(Window.orderBy("label")) - 1).alias("code"), "accounts")


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Labels coded 0..K-1 in binary text order, with account counts."""
    return label_code_table(src.train_users(spark, folder))


def dense_vectors(long: DataFrame, id_col: str, code_col: str, names: list[str]) -> DataFrame:
    """(id, label_code, features): slot i of the array holds the value of ``names[i]``, 0 when absent.

    Rows travel as lists of places and values and are filled in last, so many
    at a time that their arrays stay within ``DENSE_CELLS``.
    """
    width = len(names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, DENSE_CELLS // max(1, width))
        for batch in (b.slice(k, step) for b in batches for k in range(0, b.num_rows, step)):
            held, values = batch.column("held"), np.zeros((batch.num_rows, width))
            place, value = (x.to_numpy(zero_copy_only=False) for x in held.flatten().flatten())
            values[np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy())), place] = value
            arrays = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * width, values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label_code"), arrays], ["id", "label_code", "features"])

    index = long.sparkSession.createDataFrame(list(zip(names, range(width))), "feature string, place int")
    entry = F.struct("place", F.col("value").cast("double").alias("value"))
    return long.join(index, "feature").groupBy(F.col(id_col).alias("id"), F.col(code_col).cast("int").alias("label_code")) \
        .agg(F.collect_list(entry).alias("held")).mapInArrow(fill, f"id {long.schema[id_col].dataType.simpleString()}, label_code int, features array<double>")


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Dense feature array and label code per training account, features in name order."""
    train = src.train_users(spark, folder)
    sets = feature_sets(spark, folder)
    labels = train.select("id", F.col(schemas.LABEL).alias("label")).join(F.broadcast(label_code_table(train).select("label", "code")), "label").drop("label")
    # Every training account has at least its creation-year feature, so none is lost here.
    return dense_vectors(_rows_of(labels, *sets), "id", "code", encoding.sorted_names(feature_list(*sets)))
