"""Shared steps of the text operators: reading columns under fixed names and cutting lineage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.session import fresh_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null read as empty), as ``id`` and ``text``.

    Every operator starts from this projection, so further columns of the
    input, whatever their names, neither reach the tasks nor clash with
    columns that the operator adds.
    """
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def unused(name: str, *tables: DataFrame) -> str:
    """``name``, lengthened until no column of the tables is called so."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and that column's name.

    Decisions made per key hold for single rows, also where ids are null or
    repeated. The numbers follow the rows' places in the table's files, so
    ``docs`` must be read from files, or be small.
    """
    key = unused("_row", docs)
    return docs.withColumn(key, F.monotonically_increasing_id()), key


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    Later steps restart from these files when an executor is lost, and what
    made them runs only once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_remainder(col: str, modulus: int) -> Column:
    """crc32 of the value written as text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(F.col(col).cast("string")) % modulus


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a schema such as ``id long, payload binary``."""
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])
