"""Similar items by embedding, through an inverted-file index that holds every item.

Centres fitted to a bounded sample divide the items into cells. A search compares an item only
with the items of the cells nearest to it. How many cells that takes is not guessed: exact
neighbours of some items are found once, and the fewest cells are used that hold the wanted
share of them. Items that find too few neighbours there are compared with all.

The index is kept as tables: ``centres``, ``items`` (sorted by cell, so that a later search
reads only the cells it needs) and ``report`` (cells searched, and the share of exact neighbours
found).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.operators.vectors import NOTHING, largest, matrix, own_columns
from staymart.sources.storage import cut_lineage, job_folder, read_table

NEIGHBOURS = 10
# Most cells, and items per cell in the sample that their centres are fitted to.
MOST_CELLS = 16_384
SAMPLE_PER_CELL = 100
# Items whose exact neighbours tell how many cells to search, and the share to be found there.
MEASURED = 400
WANTED_SHARE = 0.95
# Items on either side of one comparison task, and their components, at most.
BLOCK, BLOCK_COMPONENTS = 65_536, 4_194_304
# Smaller sides than this are not split just to keep more tasks busy.
SMALL_BLOCK = 2_048
# Similarities that a task holds at once.
SCORES = 4_194_304
# Decimals of a similarity; beyond them equal vectors can differ by rounding.
DECIMALS = 12
FOUND = "id long, neighbour_id long, similarity double, home int"


def unit_vectors(items: DataFrame, item_id: str, vector: str) -> DataFrame:
    """Vectors of length one: ``id, size, vector``.

    Vectors that are NULL, all zero, or hold NULL or a number that is not finite are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(math.inf)))
    usable = (items.where(F.coalesce(finite, F.lit(False)))
              .select(F.col(item_id).alias("id"), F.size(vector).alias("size"),
                      F.transform(vector, lambda x: x.cast("double")).alias("vector"))
              .withColumn("most", F.array_max(F.transform("vector", F.abs)))
              .where(F.col("most") > 0)
              # Scaled first, so that squares neither vanish nor overflow.
              .withColumn("vector", F.transform("vector", lambda x: x / F.col("most"))))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (usable.withColumn("length", length)
            .select("id", "size", F.transform("vector", lambda x: x / F.col("length"))
                    .alias("vector")))


def fitted_centres(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Cell centres, by the number of components, from a sample of bounded size."""
    sizes = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return {}
    cells = max(1, min(MOST_CELLS, round(math.sqrt(count) / 4)))
    sample = (vectors.where(F.col("size") == sizes["size"]).orderBy(F.xxhash64("id"), "id")
              .limit(cells * SAMPLE_PER_CELL).select(array_to_vector("vector").alias("features"))
              .checkpoint())
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=8, seed=5).fit(sample)
    return {sizes["size"]: np.array(model.clusterCenters())}


def with_cells(vectors: DataFrame, centres: dict[int, np.ndarray], count: int) -> DataFrame:
    """Add the ``count`` nearest cells of each vector, nearest first, as ``cells``.

    Vectors with an unusual number of components share one cell of their own kind.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("array<int>")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            cells = pd.Series([np.zeros(1, np.int32)] * len(batch), dtype=object)
            sizes = batch.map(len).to_numpy()
            for size, points in shared.value.items():
                same = np.flatnonzero(sizes == size)
                if len(same):
                    scores = np.stack(batch.iloc[same].to_list()) @ points.T
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                    cells.iloc[same] = pd.Series(list(order.astype(np.int32)), index=same)
            yield cells

    return vectors.withColumn("cells", nearest("vector"))


def _compared(queries: pa.Table, items: pa.Table) -> pa.Table:
    """The best ``NEIGHBOURS`` of a block of items for each query, from the cells it names."""
    if not queries.num_rows or not items.num_rows:
        return pa.table({})
    ids, homes, cells = (items.column(name).to_numpy() for name in ("id", "home", "cell"))
    order = np.lexsort((ids, cells))
    ids, homes, cells, vectors = ids[order], homes[order], cells[order], matrix(items)[order]
    asked, sought = queries.column("id").to_numpy(), matrix(queries)
    named = queries.column("cells").combine_chunks()
    searched = named.flatten().to_numpy()
    by_cell = np.argsort(searched, kind="stable")
    searched = searched[by_cell]
    askers = np.repeat(np.arange(len(asked)), named.value_lengths().to_numpy())[by_cell]

    scores = np.full((len(asked), NEIGHBOURS), float(NOTHING))
    places = np.zeros((len(asked), NEIGHBOURS), np.int64)
    for cell in np.unique(cells):
        first, end = np.searchsorted(cells, [cell, cell + 1])
        here = askers[slice(*np.searchsorted(searched, [cell, cell + 1]))]
        step = max(1, SCORES // (end - first))
        for start in range(0, len(here), step):
            some = here[start:start + step]
            new = np.round(sought[some] @ vectors[first:end].T, DECIMALS)
            new[asked[some][:, None] == ids[first:end]] = NOTHING
            best, score = (np.stack(side, axis=1) for side in zip(*largest(new, NEIGHBOURS)))
            score, best = np.hstack([scores[some], score]), np.hstack([places[some], best + first])
            kept = np.lexsort((ids[best], -score), axis=1)[:, :NEIGHBOURS]
            scores[some] = np.take_along_axis(score, kept, axis=1)
            places[some] = np.take_along_axis(best, kept, axis=1)
    real = scores > NOTHING
    found = places[real]
    return pa.table({"id": np.repeat(asked, real.sum(axis=1)), "neighbour_id": ids[found],
                     "similarity": scores[real], "home": homes[found]})


def _layout(queries: DataFrame, items: DataFrame) -> DataFrame:
    """How the vectors of each size are dealt over tasks: ``size, parts, block, before``.

    Items stand in a row, cell after cell; ``before`` counts those before each cell, and every
    ``block`` of them is compared together. Queries are dealt over ``parts``. Blocks are as large
    as a task can hold, since every vector is copied once for each block of the other side.
    """
    spark = items.sparkSession
    enough = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))

    def pieces(count: int, size: int) -> int:
        most = max(1, min(BLOCK, BLOCK_COMPONENTS // max(size, 1)))
        return max(math.ceil(count / most), min(enough, math.ceil(count / SMALL_BLOCK)))

    cells: dict[int, dict[int, int]] = {}
    for size, cell, count in items.groupBy("size", "cell").count().collect():
        cells.setdefault(size, {})[cell] = count
    rows = []
    for size, asked in queries.groupBy("size").count().collect():
        if size in cells:
            counts = [cells[size].get(cell, 0) for cell in range(max(cells[size]) + 1)]
            before = [0, *map(int, np.cumsum(counts))]
            block = math.ceil(before[-1] / pieces(before[-1], size))
            rows.append((size, pieces(asked, size), block, before))
    return spark.createDataFrame(rows, "size int, parts long, block long, before array<long>")


def nearest_in_cells(queries: DataFrame, items: DataFrame) -> DataFrame:
    """The ten most similar items of the cells that each query names: ``FOUND`` and ``rank``.

    ``queries`` has ``id, size, vector, cells`` and ``items`` has ``id, size, vector, cell,
    home``. A task compares a block of neighbouring cells with a part of the queries; a query is
    sent once to each block that holds any of its cells. Large cells span several blocks.
    """
    layout = F.broadcast(_layout(queries, items))
    block = F.col("block")

    def blocks(cell: Column) -> Column:
        """The blocks that a cell spans; none if it is empty."""
        first, end = F.get("before", cell), F.get("before", cell + 1)
        return (F.when(end > first, F.sequence(F.floor(first / block), F.floor((end - 1) / block)))
                .otherwise(F.array().cast("array<long>")))

    asked = (queries.join(layout, "size")
             .select("id", "size", "vector", "cells",
                     F.pmod(F.xxhash64("id"), "parts").alias("part"),
                     F.explode(F.array_distinct(F.flatten(F.transform("cells", blocks))))
                     .alias("place")))
    first, end = F.get("before", F.col("cell")), F.get("before", F.col("cell") + 1)
    dealt = (items.join(layout, "size")
             .select("id", "size", "vector", "cell", "home",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                     F.floor((first + F.pmod(F.xxhash64("id"), end - first)) / block)
                     .alias("place")))
    key = ["size", "place", "part"]
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour_id")
    return (asked.groupBy(*key).cogroup(own_columns(dealt).groupBy(*key))
            .applyInArrow(_compared, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEIGHBOURS))


def _exact(queries: DataFrame, items: DataFrame) -> DataFrame:
    """The ten most similar of all items: each kind of vector is one cell."""
    return nearest_in_cells(queries.withColumn("cells", F.array(F.lit(0))),
                            items.withColumn("cell", F.lit(0)))


def build_index(items: DataFrame, folder: str, item_id: str = "vec_id",
                vector: str = "embedding") -> None:
    """Write the index of all ``items`` under ``folder``, replacing an earlier one."""
    spark = items.sparkSession
    vectors = cut_lineage(spark, unit_vectors(items, item_id, vector), f"{folder}/vectors")
    centres = fitted_centres(vectors, vectors.count())
    rows = [(size, cell, point.tolist()) for size, points in centres.items()
            for cell, point in enumerate(points)]
    cut_lineage(spark, spark.createDataFrame(rows, "size int, cell int, vector array<double>"),
                f"{folder}/centres")
    homes = with_cells(vectors, centres, 1).withColumn("home", F.col("cells")[0]).drop("cells")
    stored = cut_lineage(spark, homes.withColumn("cell", F.col("home"))
                         .repartitionByRange("size", "cell", "id")
                         .sortWithinPartitions("size", "cell"), f"{folder}/items")

    measured = with_cells(vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MEASURED), centres,
                          MOST_CELLS).checkpoint()
    exact = cut_lineage(spark, _exact(measured, stored), f"{folder}/exact")
    places = (exact.join(measured.select("id", "cells"), "id")
              .groupBy(F.array_position("cells", F.col("home")).alias("place")).count()
              .orderBy("place").collect())
    wanted, searched, found = WANTED_SHARE * sum(r["count"] for r in places), 1, 0
    for row in places:
        if found < wanted:
            searched, found = int(row["place"]), found + row["count"]
    cut_lineage(spark, spark.createDataFrame([(searched,)], "searched int"), f"{folder}/searched")


def search_index(spark: SparkSession, folder: str, queries: DataFrame | None = None) -> DataFrame:
    """The ten most similar items of each query: ``id, rank, neighbour_id, similarity``.

    ``queries`` come from :func:`unit_vectors`; by default they are the items themselves. An
    item with a query's own id is not among its results.
    """
    items = read_table(spark, f"{folder}/items")
    if queries is None:
        queries = read_table(spark, f"{folder}/vectors")
    centres: dict[int, list] = {}
    for row in read_table(spark, f"{folder}/centres").orderBy("size", "cell").collect():
        centres.setdefault(row["size"], []).append(row["vector"])
    searched = read_table(spark, f"{folder}/searched").first()["searched"]
    points = {size: np.array(rows) for size, rows in centres.items()}
    near = nearest_in_cells(with_cells(queries, points, searched), items).checkpoint()
    # Too few neighbours in the cells searched: compare with everything.
    enough = near.where(F.col("rank") == NEIGHBOURS).select("id")
    lacking = queries.join(enough, "id", "left_anti").checkpoint()
    return (near.join(enough, "id", "left_semi").unionByName(_exact(lacking, items))
            .select("id", "rank", "neighbour_id", "similarity"))


def share_found(exact: DataFrame, found: DataFrame) -> DataFrame:
    """The share of exact neighbours that a search found, as one row: ``neighbours, share``.

    A result counts if it is as similar to its item as the last exact neighbour.
    """
    last = exact.groupBy("id").agg(F.min("similarity").alias("last"),
                                   F.count(F.lit(1)).alias("neighbours"))
    good = (found.join(last, "id").where(F.col("similarity") >= F.col("last") - 1e-6)
            .groupBy("id").agg(F.count(F.lit(1)).alias("good")))
    return last.join(good, "id", "left").agg(
        F.sum("neighbours").alias("neighbours"),
        (F.sum(F.coalesce("good", F.lit(0))) / F.sum("neighbours")).alias("share"))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Index all items of ``embeddings`` and return the ten most similar others of each.

    The index stays under the job's folder, with a report on the share of exact neighbours
    found.
    """
    folder = job_folder(spark, root, "similar_items")
    build_index(spark.read.parquet(f"{root}/embeddings.parquet"), folder)
    found = cut_lineage(spark, search_index(spark, folder), f"{folder}/neighbours")
    cut_lineage(spark, share_found(read_table(spark, f"{folder}/exact"), found), f"{folder}/report")
    return found.withColumnRenamed("id", "vec_id").select("vec_id", "rank", "neighbour_id",
                                                          "similarity")
