"""Score a set of query vectors against all vectors, in blocks of bounded size.

Vectors are grouped into bands of similar length and each band is dealt into blocks. A query
goes only to bands that are long enough to hold the score it needs. Each block of queries meets
each block of rows in one task, as Arrow tables, so no pairs of rows pass through a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.vectors import own_columns

ROWS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 32_768
# Vectors of one band differ in length by this factor at most, so there are a few hundred bands.
BAND = 1.1
# Squared lengths from here on could give scores that do not fit 64 bits.
LONGEST = 2.0 ** 62
MOST_PARTITIONS = 20_000
# Room for rounding in bounds; scores themselves are exact.
ROOM = 1e-9


def whole_vectors(df: DataFrame, vector_id: str, vector: str, scale: int, *others: str) -> DataFrame:
    """Vectors of whole numbers, ``floor(scale * x)``: ``id, vector, length`` and ``others``.

    Whole numbers make scores exact. Rows take no part if their id or vector is NULL, if a
    component is NULL or not finite, or if a score with themselves would not fit 64 bits. An
    id that repeats counts once, with the smallest of its vectors. The result is stored.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(math.inf)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # Conditions are separate steps, since NULL vectors must be gone before their values are read.
    return (df.where(F.col(vector_id).isNotNull() & F.coalesce(finite, F.lit(False)))
            .groupBy(F.col(vector_id).alias("id"))
            .agg(F.min(F.struct(scaled.alias("vector"), *others)).alias("row"))
            .select("id", "row.*").withColumn("length", F.sqrt(squares))
            .where(F.col("length") < math.sqrt(LONGEST)).checkpoint())


def against_blocks(queries: DataFrame, rows: DataFrame,
                   search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                   queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """Run ``search`` on each block of queries with each block of rows that can matter to it.

    Both sides come from :func:`whole_vectors`, with any further columns. ``queries`` also has
    ``least``, a score that its results must reach, or NULL. No vector scores more than the
    product of the lengths. Vectors are compared only with those of as many components.
    """
    band = F.floor(F.log(F.greatest("length", F.lit(1.0))) / math.log(BAND)).cast("int")
    number = F.monotonically_increasing_id()
    banded = own_columns(rows).withColumn("band", band)
    # One entry per band, and their number is bounded by the range of lengths.
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("rows"),
                                       F.max("length").alias("longest")).collect()
    parts = max(1, math.ceil(queries.count() / queries_per_block))
    if not sizes:
        return queries.sparkSession.createDataFrame([], schema)
    blocks = {r["band"]: math.ceil(r["rows"] / ROWS_PER_BLOCK) for r in sizes}
    bands = F.array(*[F.struct(F.lit(r["band"]).alias("band"), F.lit(r["longest"]).alias("longest"),
                               F.lit(blocks[r["band"]]).alias("blocks")) for r in sizes])
    of_band = F.element_at(F.create_map(*[F.lit(x) for item in blocks.items() for x in item]),
                           F.col("band"))
    # A little room for rounding; the search itself is exact.
    reached = F.filter(bands, lambda b: F.col("least").isNull() | (
        F.col("length") * b["longest"] * (1 + ROOM) + ROOM >= F.col("least")))
    key = ["size", "part", "band", "block"]
    dealt_queries = (
        queries.select("*", F.size("vector").alias("size"),
                       F.pmod(number, F.lit(parts)).cast("int").alias("part"),
                       F.explode(reached).alias("to"))
        .select("*", "to.band",
                F.explode(F.sequence(F.lit(0), F.col("to.blocks") - 1)).alias("block"))
        .drop("to"))
    dealt_rows = (
        banded.select("*", F.size("vector").alias("size"),
                      F.pmod(number, of_band).cast("int").alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    # Cells cost far more time than their bytes suggest, so they are not left to be merged.
    tasks = min(MOST_PARTITIONS, 3 * parts * sum(blocks.values()))

    def meet(some: pa.Table, block: pa.Table) -> pa.Table:
        return search(some, block) if some.num_rows and block.num_rows else pa.table({})

    return (dealt_queries.repartition(tasks, *key).groupBy(*key)
            .cogroup(dealt_rows.repartition(tasks, *key).groupBy(*key)).applyInArrow(meet, schema))


def exact_type(*lengths: np.ndarray) -> type:
    """A fast number type that holds all products of vectors of such lengths exactly."""
    return np.float64 if math.prod(float(some.max()) for some in lengths) < 2 ** 53 else np.int64


def as_table(schema: str, found: Sequence[tuple]) -> pa.Table:
    """A table of ``long`` columns, as named in ``schema``, from tuples of arrays or numbers."""
    names = [column.split()[0] for column in schema.split(", ")]
    parts = zip(*found) if found else [()] * len(names)
    return pa.table({name: np.concatenate([np.empty(0, np.int64), *map(np.atleast_1d, column)])
                     for name, column in zip(names, parts)})
