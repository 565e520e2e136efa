"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the token budget in proportion to its weight, but
never more than ``max_epochs`` times what it holds. What a clamped source
cannot use is shared again among the others by weight, until none is above its
limit. Documents are then repeated: every document of a source as often as its
target holds the source in full, and a seeded choice of documents once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
# Hash buckets per source; a source's running total is built from their sums.
BUCKETS = 4096
# Passes that fill what the previous ones left open with documents that still fit.
FILL_PASSES = 3


def source_targets(totals: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """``totals`` (source, source_size) with each source's number ``sid`` and ``target``.

    Sources take the weights in turn, by code point, null last. With sources
    ordered by limit over weight, clamping one after the other raises the
    level (words per weight) that the rest would get; the first source whose
    limit is not below that level fixes it for all that follow. One row per
    source passes through these windows, never documents.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("sid"), F.lit(len(weights))) + 1).cast("int"))
    limits = (totals.withColumn("sid", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * float(max_epochs))
              .withColumn("ratio", F.col("limit") / F.col("weight")))
    before = Window.orderBy("ratio", "sid").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("ratio", "sid").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (limits.withColumn("level", level)
            .withColumn("final", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("level") > F.col("ratio"), F.col("limit"))
                        .otherwise(F.least("limit", F.col("final") * F.col("weight"))))
            .select("sid", "source", "source_size", "target"))


def _choose(rows: DataFrame, seed: int) -> DataFrame:
    """Mark in ``chosen`` further documents whose sizes together stay within their source's ``gap``.

    Documents stand in a seeded random order. Whole hash buckets are taken
    while their summed sizes fit; only the one bucket in which the gap ends is
    ordered document by document, so that no task sees a whole source.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    open_ = rows.filter(~F.col("chosen") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))) \
        .withColumn("bucket", F.pmod(order, F.lit(BUCKETS)))
    sums = open_.groupBy("sid", "bucket").agg(F.sum("size").alias("held"), F.first("gap").alias("room"))
    sums = sums.withColumn("upto", F.sum("held").over(Window.partitionBy("sid").orderBy("bucket")))
    # At most one bucket per source has its end beyond the gap and its start within it.
    taken = sums.filter(F.col("upto") - F.col("held") < F.col("room")) \
        .select(F.col("sid").alias("t_sid"), F.col("bucket").alias("t_bucket"),
                (F.col("room") - F.col("upto") + F.col("held")).alias("left"), (F.col("upto") <= F.col("room")).alias("all_fit"))
    marked = rows.withColumn("bucket", F.pmod(order, F.lit(BUCKETS))) \
        .withColumn("fits", ~F.col("chosen") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))) \
        .join(taken, (F.col("sid") == F.col("t_sid")) & (F.col("bucket") == F.col("t_bucket")) & F.col("fits"), "left")
    edge = F.col("fits") & ~F.coalesce("all_fit", F.lit(True))
    inside = Window.partitionBy("sid", "bucket").orderBy(order, "doc_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = marked.filter(edge).withColumn("now", F.sum("size").over(inside) <= F.col("left"))
    rest = marked.filter(~edge).withColumn("now", F.coalesce("all_fit", F.lit(False)))
    return rest.unionByName(edges).withColumn("chosen", F.col("chosen") | F.col("now")).select(rows.columns)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (size times copies) and copies.

    Documents are added while they fit what their source still lacks. At the
    end one more is, if that brings the source nearer to its target.

    Sizes count words; null and empty texts have none, take part and are taken
    with zero words. The budget is the size of all documents. Rows of a
    repeated id are treated alike as separate documents of equal order. An
    empty table gives an empty result. The same seed gives the same mix.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs),
                    "mix-targets").withColumnRenamed("source", "t_source")
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("t_source")))
            .withColumn("whole", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
            .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
            .select("doc_id", "row", "sid", "size", "source_size", "target", "whole", F.col("part").alias("gap"), "part",
                    F.lit(False).alias("chosen")))
    for turn in range(FILL_PASSES):
        rows = saved(_choose(rows, seed + turn), "mix-choice")
        used = rows.groupBy("sid").agg(F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0)).alias("used"))
        rows = rows.join(saved(used, "mix-used"), "sid").withColumn("gap", F.col("part") - F.col("used")).drop("used")
    off = F.abs(F.col("gap") - F.col("size"))
    last = rows.filter(~F.col("chosen") & (F.col("size") > 0) & (off < F.col("gap"))) \
        .groupBy("sid").agg(F.min(F.struct(off, F.xxhash64(F.lit(seed), F.col("doc_id")), "row"))["row"].alias("last"))
    rows = rows.join(saved(last, "mix-last"), "sid", "left").withColumn("chosen", F.col("chosen") | F.coalesce(F.col("row") == F.col("last"), F.lit(False)))
    copies = (F.col("whole") + F.col("chosen").cast("long")).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))
