"""Joins and column names shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows, and bytes of their values as JSON, up to which a side is sent to every executor.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def read(spark, root: str, table: str) -> DataFrame:
    """The Parquet table ``table`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame) -> DataFrame:
    """Store ``df`` and mark it for broadcast if it is small, by its rows and by its bytes.

    Beyond that the join stays a shuffle join, whose large partitions adaptive execution
    splits.
    """
    stored = df.checkpoint()
    if stored.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        return stored
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0]
    return F.broadcast(stored) if (size or 0) <= BROADCAST_BYTES else stored


def document_key(doc_id: str, text: str) -> Column:
    """Tells documents apart even where ids are NULL or repeat over different texts.

    Keys sort by id, with NULL last.
    """
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"),
                    F.xxhash64(F.col(text)).alias("text_hash"))
