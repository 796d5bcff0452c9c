"""Shards of equal size that all hold the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A row's rank as a fraction
of its source's size says how far into the source it stands. Sorted by that fraction, every
stretch of the corpus has the same mixture, so it is cut into shards of equal length.

Both rankings come from distributed sorts: a row's number within its partition is added to
the number of rows in the partitions before it. Texts are measured first and never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from staymart.llm.tables import read

SHARDS = 16
SEED = 7
# monotonically_increasing_id() has the partition above this bit and the row's number below.
PARTITION_BIT = 33


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Sort ``rows`` and add each row's place in that order, from 0, as ``name``.

    The window runs over one row per partition.
    """
    placed = rows.sort(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright(name, PARTITION_BIT).alias("partition")
    sizes = placed.groupBy(partition).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("partition", (F.sum("size").over(
        Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))).alias("before"))
    starts = before.agg(F.map_from_entries(F.collect_list(F.struct(
        "partition", F.coalesce("before", F.lit(0)).alias("before"))))).scalar()
    inside = F.col(name).bitwiseAND((1 << PARTITION_BIT) - 1)
    return placed.withColumn(name, inside + F.element_at(starts, F.shiftright(name, PARTITION_BIT)))


def assign_shards(rows: DataFrame, source: str, row_hash: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in it, to ``rows``, replacing such columns.

    Shards differ by one row at most. Each source, NULL being one too, is spread evenly over
    them. ``row_hash`` names a column of seeded hashes, which should tell rows apart; rows
    that agree in it are copies, whose order makes no difference.
    """
    others = {c for c in rows.columns}
    rank, total, part = "rank", "total", "part"
    while {rank, total, part} & others:
        rank, total, part = rank + "_", total + "_", part + "_"
    by_source = numbered(rows, rank, F.col(source), F.col(row_hash))
    sizes = by_source.groupBy(source).agg(F.count(F.lit(1)).alias(total), F.min(rank).alias(part))
    named = sizes.withColumnRenamed(source, "source_")
    known = by_source.join(named, by_source[source].eqNullSafe(named["source_"]))
    fraction = (F.col(rank) - F.col(part) + 0.5) / F.col(total)
    placed = numbered(known.withColumn(part, fraction).drop("source_", total), rank, F.col(part),
                      F.col(source), F.col(row_hash))
    count = placed.count()
    shard = F.floor(F.col(rank) * shards / count)
    first = F.ceil(F.col("shard") * count / shards)
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col(rank) - first).cast("long")).drop(rank, part))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("row_hash"))
    return assign_shards(rows, "source", "row_hash").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
