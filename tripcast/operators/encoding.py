"""Category vocabularies, indicator (one-hot) and count encoders.

Encoders work in long form -- ``(key, feature, value)`` rows, zeros omitted --
so their width never depends on the data. A wide table (one column per
feature) is produced only on request, in groups of columns.

Vocabularies stay DataFrames: they are joined, never collected, so a
free-text attribute with millions of values does not pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tripcast.functions import text

# Columns per table of a wide output; more names go to further tables with the same key.
WIDE_COLUMNS = 1_000
# Values of wide tables that a task fills in at once.
WIDE_CELLS = 4_000_000


def unpivot_categories(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, column, pos, value)``: one row per input row and listed column.

    ``pos`` is the column's position in ``columns`` and ``value`` its value as
    text (integers as plain digits, null kept).
    """
    entries = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("pos"),
                        F.col(c).cast("string").alias("value"))
               for i, c in enumerate(columns)]
    return df.select(key, F.inline(F.array(*entries)))


def vocabulary(pairs: DataFrame) -> DataFrame:
    """Distinct ``(column, pos, value)`` with slug, short and full names and row counts."""
    counted = pairs.groupBy("column", "pos", "value").agg(F.count(F.lit(1)).alias("accounts"))
    slug = text.slug(F.col("value"))
    return counted.select(
        "column", "pos", "value",
        slug.alias("slug"),
        text.short_name(F.col("column"), slug).alias("short_name"),
        text.full_name(F.col("column"), slug).alias("full_name"),
        "accounts",
    )


def _owner_order():
    # Later column first, then a missing value, then the value last in binary order.
    return F.struct(F.col("pos"), F.col("value").isNull(), F.col("value"))


def name_owners(vocab: DataFrame, name_col: str = "short_name") -> DataFrame:
    """Mark, for every name, the one ``(column, value)`` pair that owns it.

    When pairs collide on a name, the pair of the later column owns it; within
    a column, a missing value owns its name first, then the value last in
    binary text order. Computed as a grouped ``max`` (partial aggregation), so
    a name shared by very many values is no hot spot.
    """
    best = (vocab.groupBy(name_col).agg(F.max(_owner_order()).alias("_best"))
            .select(name_col, F.col("_best.pos").alias("_pos"), F.col("_best.value").alias("_value")))
    joined = vocab.join(best, on=name_col, how="inner")
    wins = (F.col("pos") == F.col("_pos")) & F.col("value").eqNullSafe(F.col("_value"))
    return joined.withColumn("wins", wins).drop("_pos", "_value")


def indicator_rows(pairs: DataFrame, owners: DataFrame, key: str,
                   name_col: str = "short_name") -> DataFrame:
    """``(key, feature)`` for every indicator equal to 1.

    A row's indicator is 1 for the name its ``(column, value)`` owns. Missing
    values never equal anything, so names owned by a missing value are all
    zero and produce no rows; losing values produce no rows either.
    """
    winners = owners.where(F.col("wins") & F.col("value").isNotNull()) \
        .select("column", "value", F.col(name_col).alias("feature"))
    return pairs.where(F.col("value").isNotNull()).join(winners, on=["column", "value"],
                                                         how="inner").select(key, "feature")


def sorted_names(names: DataFrame, column: str = "feature") -> list[str]:
    """The distinct names of a table in binary text order."""
    return sorted(r[0] for r in names.select(column).distinct().collect())


def dense_indicators(keyed_values: DataFrame, key: str, owners: DataFrame, column: str,
                     name_col: str = "short_name") -> DataFrame:
    """``(key, feature, value)`` for every key and every name of one column, value 0 or 1.

    The names are expanded per row rather than by a join. Keys are dealt out
    evenly before that, as the expansion makes each of them many rows.
    They reach the plan as one text, which stays small work for the planner
    however many there are; names hold no line breaks.
    """
    col_owners = owners.where(F.col("column") == column)
    names = sorted_names(col_owners.select(F.col(name_col).alias("feature")))
    owned = col_owners.where(F.col("wins") & F.col("value").isNotNull()) \
        .select(F.col("value").alias("_v"), F.col(name_col).alias("_owned"))
    rows = keyed_values.select(key, F.col(column).cast("string").alias("_v")) \
        .join(owned, on="_v", how="left") \
        .repartition(int(keyed_values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    feature = F.explode(F.split(F.lit("\n".join(names)), "\n")).alias("feature")
    exploded = rows.select(key, "_owned", feature)
    return exploded.select(key, "feature",
                           F.coalesce((F.col("feature") == F.col("_owned")).cast("int"), F.lit(0)).alias("value"))


def numeric_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, feature, value)`` from numeric columns, zero and null values omitted."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    long = df.select(key, F.inline(F.array(*entries)))
    return long.where(F.col("value").isNotNull() & (F.col("value") != 0))


def category_counts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, column, value, rows)``: rows per key and value of each listed column.

    Rows are first counted per distinct (key, values...) combination, with
    map-side partial aggregation, and only then expanded to one row per
    column: the expansion multiplies the (much smaller) combination table
    instead of the raw rows, and a key holding a large share of the rows with
    few distinct values collapses before any shuffle. The combinations are
    then dealt out by key, so neither their expansion nor a later grouping by
    key and name is shuffled.
    """
    combos = df.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("_n")).repartition(key)
    long = combos.select(key, "_n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    return long.groupBy(key, "column", "value").agg(F.sum("_n").alias("rows"))


def count_features(counts: DataFrame, key: str) -> DataFrame:
    """Name counts by full slug (``column_slug``) and add counts whose names coincide."""
    named = counts.select(key, text.full_name(F.col("column"), text.slug(F.col("value"))).alias("feature"), "rows")
    return named.groupBy(key, "feature").agg(F.sum("rows").alias("count"))


def to_wide(long: DataFrame, key: str, names: Sequence[str], feature_col: str = "feature",
            value_col: str = "value") -> DataFrame:
    """One row per key, one column per listed name, absent pairs 0.

    Only the values that a key has are shuffled. The columns are filled in
    last, for some keys at a time. Keys are dealt out by number, as their rows
    are small in the shuffle and large once filled in.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, WIDE_CELLS // max(1, len(names)))
        for batch in (b.slice(k, step) for b in batches for k in range(0, b.num_rows, step)):
            held, values = batch.column("held"), np.zeros((len(names), batch.num_rows))
            place, value = (x.to_numpy(zero_copy_only=False) for x in held.flatten().flatten())
            values[place, np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy()))] = value
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, values)], [key, *names])

    places = F.broadcast(long.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "_name string, place int"))
    entry = F.when(F.col("place").isNotNull(), F.struct("place", F.coalesce(F.col(value_col).cast("double"), F.lit(0.0)).alias("value")))
    tasks = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType([long.schema[key], *[StructField(n, DoubleType()) for n in names]])
    return long.join(places, F.col(feature_col) == F.col("_name"), "left").select(key, entry.alias("entry")) \
        .repartition(tasks, key).groupBy(key).agg(F.collect_list("entry").alias("held")).mapInArrow(fill, schema)


def write_wide(long: DataFrame, key: str, path: str) -> None:
    """Write every name as a column, ``WIDE_COLUMNS`` at a time, to ``path/columns=<n>``; each table has the key.

    ``long`` is read once and dealt by column group; each table is then built
    from the rows of its own group, and of the list of keys, as it has a row for
    every key.
    """
    names = sorted_names(long)
    groups = [names[k:k + WIDE_COLUMNS] for k in range(0, len(names), WIDE_COLUMNS)]
    if len(groups) > 1:
        place = long.sparkSession.createDataFrame([(n, k) for k, g in enumerate(groups) for n in g], "feature string, columns int")
        long.join(place, "feature").select(key, "feature", "value", "columns").write.partitionBy("columns").parquet(f"{path}-rows")
        long.sparkSession.read.parquet(f"{path}-rows").select(key).distinct().write.parquet(f"{path}-keys")
    for k, group in enumerate(groups):
        part = long
        if len(groups) > 1:
            keys = long.sparkSession.read.parquet(f"{path}-keys")
            part = long.sparkSession.read.parquet(f"{path}-rows/columns={k}").unionByName(keys, allowMissingColumns=True)
        to_wide(part, key, group).write.mode("overwrite").parquet(f"{path}/columns={k}")


def quote(name: str) -> str:
    """Backtick-quote a generated column name (names may hold dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"
