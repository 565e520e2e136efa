"""CSV exports in: declared schemas, null tokens, quarantined rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripcast import schemas
from tripcast.session import fresh_path
from tripcast.sources import csv as csv_io


def ingest_csv(spark: SparkSession, paths: Sequence[str] | str, schema, quarantine: str | None = None,
               null_tokens: Sequence[str] = csv_io.NULL_TOKENS) -> DataFrame:
    """Parsed rows of the CSV files; rejected rows are written to ``quarantine`` with a reason."""
    rows, rejected = csv_io.read_csv_checked(spark, paths, schema, null_tokens)
    rejected.write.mode("overwrite").parquet(quarantine or fresh_path(spark, "csv_quarantine"))
    return rows


def ingest_users_csv(spark: SparkSession, paths: Sequence[str] | str, quarantine: str | None = None,
                     null_tokens: Sequence[str] = csv_io.NULL_TOKENS) -> DataFrame:
    """Account CSV exports parsed against the training schema; rejects quarantined."""
    return ingest_csv(spark, paths, schemas.TRAIN_USERS, quarantine, null_tokens)


def ingest_sessions_csv(spark: SparkSession, paths: Sequence[str] | str, quarantine: str | None = None,
                        null_tokens: Sequence[str] = csv_io.NULL_TOKENS) -> DataFrame:
    """Session-log CSV exports parsed against the log schema; rejects quarantined."""
    return ingest_csv(spark, paths, schemas.WEB_SESSIONS, quarantine, null_tokens)
