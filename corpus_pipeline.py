"""From crawled documents to sharded training data, one stage after the other.

Each stage takes the documents that the one before it kept, written as Parquet
in the shared work folder, so that a lost executor never sets the run back by
more than one stage. Stages decide about single rows, so documents whose id is
null or repeated are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import decontaminate, mixing, near_duplicates, quality, queries, sharding
from tripcast.llm.tables import read, saved, unused, with_row_key


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    rows, key = with_row_key(docs)
    good = rows.join(queries.good_examples(spark, sf_dir), "doc_id", "left_semi").select(key)
    return quality.keep_resampled(rows, good, id_col=key).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates: that which stands first in the table."""
    rows, key = with_row_key(docs)
    copies = near_duplicates.near_duplicates(rows, id_col=key).filter(F.col(key) != F.col("class_id")).select(key)
    return rows.join(copies, key, "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, key = with_row_key(docs)
    leaks = decontaminate.find_leaks(rows, read(spark, sf_dir, "benchmark"), id_col=key).select(key).distinct()
    return rows.join(leaks, key, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the source mix takes it."""
    rows, key = with_row_key(docs)
    times = unused("_times", rows)
    copies = mixing.mix_sources(rows, id_col=key).filter("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").cast("int").alias(times))
    return rows.join(copies, key).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col(times))).alias(times)).drop(times)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with the name of its shard."""
    return sharding.assign_shards(docs, queries.SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"corpus-stage{k}")
    return docs
