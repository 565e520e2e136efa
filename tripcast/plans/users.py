"""Account-table jobs: stacking, cleaning, calendar features and id splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast import schemas
from tripcast.functions import dates
from tripcast.operators import cleaning, tables
from tripcast.session import fresh_path
from tripcast.sources import keyed
from tripcast.sources import tables as src

AGE_LOW, AGE_HIGH, AGE_MISSING = 15.0, 90.0, -1.0
TRACKED_MISSING = "-1"

USER_COLUMNS = [name for name, _ in schemas.USER_FIELDS] + [schemas.LABEL]


def load_users(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The training and scoring exports with their declared schemas."""
    return src.train_users(spark, folder), src.test_users(spark, folder)


def stacked_users(spark: SparkSession, folder: str, source_flag: bool = False) -> DataFrame:
    """Training rows then test rows, matched by name; test labels null."""
    train, test = load_users(spark, folder)
    if source_flag:
        train = train.withColumn("from_train", F.lit(True))
        test = test.withColumn("from_train", F.lit(False))
    return tables.union_by_name(train, test)


def account_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account id; an id in both tables takes its training row."""
    train, test = load_users(spark, folder)
    return tables.accounts(train, test)


def created_filled(df: DataFrame) -> Column:
    """Creation time: the date at midnight, or first activity (time kept) when missing."""
    return cleaning.fill_from(dates.parse_date(df["date_account_created"], "date_account_created"),
                              dates.parse_stamp(df["timestamp_first_active"], "timestamp_first_active"))


def clean_user_rows(df: DataFrame) -> DataFrame:
    """Parse dates, fill creation, blank implausible ages, mark missing tracking.

    One projection, no shuffle. ``date_first_booking`` (which leaks the label)
    is dropped.
    """
    out = []
    for name in USER_COLUMNS:
        if name == "date_first_booking" or name not in df.columns:
            continue
        if name == "date_account_created":
            out.append(created_filled(df).alias(name))
        elif name == "timestamp_first_active":
            out.append(dates.parse_stamp(df[name], name).alias(name))
        elif name == "age":
            out.append(cleaning.clean_number(df[name], AGE_LOW, AGE_HIGH, AGE_MISSING).alias(name))
        elif name == "first_affiliate_tracked":
            out.append(cleaning.text_sentinel(df[name], TRACKED_MISSING).alias(name))
        else:
            out.append(df[name])
    extra = [df[c] for c in df.columns if c not in USER_COLUMNS]
    return df.select(*out, *extra)


def cleaned_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per account (training row first)."""
    return clean_user_rows(account_rows(spark, folder))


# ---- named jobs -----------------------------------------------------------

def union_users(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test exports stacked by name, duplicates and shared ids kept."""
    return stacked_users(spark, folder).select(*USER_COLUMNS)


def clean_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stack both exports, clean them, write the cleaned table and return it as written."""
    out = out or fresh_path(spark, "clean_users")
    clean_user_rows(stacked_users(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def parse_user_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed creation and first-activity timestamps per account, with the fill flag."""
    df = account_rows(spark, folder)
    return df.select(
        "id",
        created_filled(df).alias("date_account_created"),
        dates.parse_stamp(df["timestamp_first_active"], "timestamp_first_active").alias("timestamp_first_active"),
        df["date_account_created"].isNull().alias("created_filled"),
    )


def clean_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age per account, -1 unless strictly between 15 and 90."""
    return cleaned_accounts(spark, folder).select("id", "age")


def affiliate_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """first_affiliate_tracked per account, '-1' when missing."""
    return cleaned_accounts(spark, folder).select("id", "first_affiliate_tracked")


def calendar_columns(created: Column, active: Column) -> list[Column]:
    """Weekday, month, quarter and year of creation; hour, weekday, day, month, quarter and year of first activity."""
    return [
        dates.weekday(created).alias("day_account_created"),
        F.month(created).alias("month_account_created"),
        F.quarter(created).alias("quarter_account_created"),
        F.year(created).alias("year_account_created"),
        F.hour(active).alias("hour_first_active"),
        dates.weekday(active).alias("day_first_active"),
        F.dayofmonth(active).alias("dom_first_active"),
        F.month(active).alias("month_first_active"),
        F.quarter(active).alias("quarter_first_active"),
        F.year(active).alias("year_first_active"),
    ]


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each account's creation and first activity."""
    df = cleaned_accounts(spark, folder)
    return df.select("id", *calendar_columns(df["date_account_created"], df["timestamp_first_active"]))


def day_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Floored day gaps between creation and first activity, both directions."""
    df = cleaned_accounts(spark, folder)
    created, active = df["date_account_created"], df["timestamp_first_active"]
    return df.select(
        "id",
        dates.floor_days(created, active).alias("created_less_active"),
        dates.floor_days(active, created).alias("days_first_activity_after_creation"),
    )


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked rows whose id occurs in the training export (semi join)."""
    train, _ = load_users(spark, folder)
    stacked = stacked_users(spark, folder, source_flag=True)
    return tables.with_ids_in(stacked, train, "id").select("id", "from_train", schemas.LABEL)


def test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked rows whose id occurs nowhere in the training export (anti join)."""
    train, _ = load_users(spark, folder)
    return tables.without_ids_in(stacked_users(spark, folder), train, "id").select("id")


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in both exports and whether every shared attribute agrees (null-safe)."""
    train, test = load_users(spark, folder)
    shared = [c for c in test.columns if c in train.columns and c not in ("id", "date_first_booking")]
    a, b = train.alias("a"), test.alias("b")
    same = F.lit(True)
    for c in shared:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return a.join(b, on="id", how="inner").select("id", same.alias("same_attributes"))


def users_upsert(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the training export into a keyed table, then merge the test export into it.

    Existing (labelled) rows win; unseen ids are inserted with a null label.
    Each step writes a new committed snapshot, so rerunning the merge or
    resuming after a stop gives the same table.
    """
    train, test = load_users(spark, folder)
    table = keyed.VersionedTable(spark, path or fresh_path(spark, "users_table"))
    if table.latest() is None:
        table.commit(train.select(*USER_COLUMNS))
    merged = keyed.upsert_keep_existing(table.read(), test, "id").select(*USER_COLUMNS)
    table.commit(merged)
    return table.read()
