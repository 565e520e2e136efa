"""Production runs of the text operators: each reads its whole table from ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm import (bitplane_clusters, decontaminate, language_model, mixing, near_duplicates, neighbours, quality, ranked_search, sanitise, sharding,
                          toxicity, url_filter, warc)
from tripcast.llm.tables import read

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]
SHARDS = [f"shard-{k:03d}" for k in range(256)]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every crawled page."""
    return url_filter.judge_urls(read(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    return sharding.assign_shards(read(spark, folder, "documents").select("doc_id", "source"), SHARDS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes every document."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def good_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read(spark, folder, "labels").filter("quality = 1").select(F.col("doc_id"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by importance resampling towards those labelled as good."""
    return quality.resample(read(spark, folder, "documents"), good_examples(spark, folder))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and terms that give it away, in every document."""
    return sanitise.find_personal_data(read(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every 50th one."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document."""
    return language_model.score_texts(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page as it stands in web archives written from the table: its payload's size and digest, and the page it repeats."""
    return warc.read_archives(warc.write_archives(read(spark, folder, "pages"))) \
        .select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri", "intact")


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return ranked_search.best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, after ten rounds of eight centroids."""
    return bitplane_clusters.cluster_vectors(read(spark, folder, "embeddings"))
