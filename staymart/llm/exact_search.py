"""Exact search for the vectors with the largest inner product with each query.

Vectors are grouped into buckets of similar length. The score that a query already has for its
k-th best vector, divided by the query's length and the longest one in a bucket, is the cosine
that a vector of the bucket needs at least. Above 1 the bucket is skipped. Near 1 few vectors can
reach it, and their leading coordinates must lie close to the query's, so candidates are cut
out by coordinate. Otherwise they are cut by length alone and scored together. Every candidate
is then scored exactly, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.llm.tables import read
from staymart.llm.vector_blocks import (ROOM, against_blocks, as_table, exact_type,
                                         whole_vectors)
from staymart.operators.vectors import NOTHING, largest, matrix

NEIGHBOURS = 5
SCALE = 256
QUERY_EVERY = 50
# The longest vectors, against which every query gets its first threshold.
FIRST_ROWS = 2_048
# Cosine from which candidates are cut out by coordinate, and the coordinates compared.
NARROW_COSINE = 0.9
COORDINATES = 3
# Queries scored at once, which bounds the memory for scores.
QUERIES_AT_ONCE = 512
FOUND = "query_id long, id long, score long"


def _near_by_coordinate(directions: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have the cosine with a unit query, by its leading coordinates.

    The angle between two vectors bounds how far apart their angles to an axis can be.
    """
    leading = np.argsort(-np.abs(query))[:COORDINATES]
    to_axis, apart = np.arccos(np.clip(query[leading], -1, 1)), np.arccos(min(cosine, 1.0))
    low = np.cos(np.minimum(np.pi, to_axis + apart)) - ROOM
    high = np.cos(np.maximum(0, to_axis - apart)) + ROOM
    inside = np.ones(len(directions), bool)
    for axis, least, most in zip(leading, low, high):
        inside &= (directions[:, axis] >= least) & (directions[:, axis] <= most)
    return np.flatnonzero(inside)


def best_in_bucket(queries: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a bucket for each query that reach its ``least`` score."""
    ids, query_ids = bucket.column("id").to_numpy(), queries.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")  # of equal scores the first has the smallest id
    ids, lengths = ids[order], bucket.column("length").to_numpy()[order]
    reach = queries.column("length").to_numpy()
    numbers = exact_type(reach, lengths)
    vectors, sought = matrix(bucket)[order].astype(numbers), matrix(queries).astype(numbers)
    least = queries.column("least").fill_null(NOTHING).to_numpy()
    cosine = least / np.maximum(reach * lengths.max(), ROOM)
    narrow = (cosine >= NARROW_COSINE) & (cosine <= 1 + ROOM)
    found: list[tuple] = []

    def keep_best(some: np.ndarray, candidates: np.ndarray) -> None:
        scores = sought[some] @ vectors[candidates].T
        scores[query_ids[some][:, None] == ids[candidates]] = NOTHING
        for best, score in largest(scores, k):
            score = score.astype(np.int64)
            good = (score > NOTHING) & (score >= least[some])
            found.append((query_ids[some][good], ids[candidates][best[good]], score[good]))

    if narrow.any():
        directions = vectors / np.maximum(lengths, ROOM)[:, None]
        for one in np.flatnonzero(narrow):
            near = _near_by_coordinate(directions, sought[one] / reach[one], cosine[one] - ROOM)
            if len(near):
                keep_best(np.array([one]), near)
    wide = np.flatnonzero(cosine < NARROW_COSINE)
    needed = least / np.maximum(reach, ROOM)
    wide = wide[np.argsort(needed[wide])]
    for start in range(0, len(wide), QUERIES_AT_ONCE):
        some = wide[start:start + QUERIES_AT_ONCE]
        long_enough = np.flatnonzero(lengths * (1 + ROOM) + ROOM >= needed[some].min())
        if len(long_enough):
            keep_best(some, long_enough)
    return as_table(FOUND, found)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best of ``vectors`` for each query: ``query_id, rank, id, score``.

    Both come from ``vector_blocks.whole_vectors``. Equal scores go to the smaller id. A
    vector with the query's own id is no result. Queries with fewer others get all of them;
    without vectors or queries there are no rows.
    """
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def search(some: pa.Table, bucket: pa.Table) -> pa.Table:
        return best_in_bucket(some, bucket, k)

    asked = queries.select("id", "vector", "length")
    longest = vectors.orderBy(F.desc("length"), "id").limit(FIRST_ROWS).checkpoint()
    first = against_blocks(asked.withColumn("least", F.lit(None).cast("long")), longest, search,
                           FOUND)
    least = (first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
             .select(F.col("query_id").alias("id"), F.col("score").alias("least")))
    found = against_blocks(asked.join(least, "id", "left").checkpoint(), vectors, search, FOUND)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all others."""
    vectors = whole_vectors(read(spark, root, "embeddings"), "vec_id", "embedding", SCALE)
    found = top_products(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
