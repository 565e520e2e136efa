"""Load the input tables from a folder of Parquet files by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Only the columns a job selects are read from the files: the scan's
    ``ReadSchema`` follows the projection, and filters are pushed into it.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def train_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with a known destination."""
    return read_table(spark, folder, "train_users")


def test_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts to score."""
    return read_table(spark, folder, "test_users")


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The web-request log."""
    return read_table(spark, folder, "web_sessions")


def timed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The log of requests with the times at which they were made and logged."""
    return read_table(spark, folder, "timed_requests")


def countries(spark: SparkSession, folder: str) -> DataFrame:
    """Destination facts, one row per country code."""
    return read_table(spark, folder, "countries")


def age_gender_bkts(spark: SparkSession, folder: str) -> DataFrame:
    """Population by destination, age band and sex."""
    return read_table(spark, folder, "age_gender_bkts")
