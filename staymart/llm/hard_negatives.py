"""Hard negatives for contrastive training: close vectors of another label.

For each anchor and each of its best positives, the best rows of other labels are sought whose
score lies within a window below the positive's. Anchors are linked by a spanning tree of
short edges. A row's score with an anchor is at least its score with the parent anchor less the
length of the edge times the row's length, and at most their sum. Only rows whose bounds
overlap what an anchor looks for are scored again; the others keep their bounds, which
serve the anchor's own children.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.vector_blocks import (ROOM, against_blocks, as_table, exact_type,
                                         whole_vectors)
from staymart.operators.vectors import NOTHING, largest, matrix

POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
SCALE = 256
ANCHOR_EVERY = 50
ANCHORS_PER_BLOCK = 4_096
# Anchors linked by one tree; their bounds for a block of rows are held in memory.
ANCHORS_PER_TREE = 512
POSITIVE = "anchor_id long, id long, score long"
NEGATIVE = "anchor_id long, positive_id long, positive_score long, id long, score long"


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Every anchor with its parent and their distance, parents first and close ones linked.

    The first is its own parent.
    """
    points = anchors.astype(np.float64)
    squares = (points * points).sum(axis=1)
    apart, parents = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    apart[0] = 0
    left = np.ones(len(points), bool)
    for _ in range(len(points)):
        one = int(np.where(left, apart, np.inf).argmin())
        left[one] = False
        yield one, int(parents[one]), float(np.sqrt(apart[one]))
        squared = np.maximum(squares + squares[one] - 2 * (points @ points[one]), 0)
        closer = left & (squared < apart)
        apart[closer], parents[closer] = squared[closer], one


def scored_along_tree(anchors: np.ndarray, reach: np.ndarray, rows: np.ndarray,
                      lengths: np.ndarray,
                      wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                      ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor with the rows that it wants, by their places, and their exact scores.

    ``wanted`` is given an anchor and lower and upper bounds for all rows' scores with it, and
    says which rows can matter. ``reach`` and ``lengths`` are the lengths of both sides.
    """
    low, high = np.empty((2, len(anchors), len(rows)))
    for one, parent, distance in spanning_tree(anchors):
        if one == parent:
            low[one], high[one] = -np.inf, np.inf
        else:
            change = (distance + ROOM * (distance + reach[one])) * lengths + ROOM
            low[one], high[one] = low[parent] - change, high[parent] + change
        look = np.flatnonzero(wanted(one, low[one], high[one]))
        if one == parent or 2 * len(look) > len(rows):  # all rows cost no more than many
            scores = rows @ anchors[one]
            low[one] = high[one] = scores
            scores = scores[look]
        else:
            scores = rows[look] @ anchors[one]
            low[one, look] = high[one, look] = scores
        yield one, look, scores


class _Side:
    """The columns of a block as arrays, ordered by id or label and id."""

    def __init__(self, table: pa.Table, by_label: bool = False):
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.order = np.lexsort((ids, labels)) if by_label else np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[self.order], labels[self.order]
        self.lengths = table.column("length").to_numpy()[self.order]
        self.vectors = matrix(table)[self.order]


def positives_in_block(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each anchor's own label in a block."""
    asked, block = _Side(anchors, by_label=True), _Side(rows)
    numbers = exact_type(asked.lengths, block.lengths)
    found: list[tuple] = []
    for label in np.intersect1d(asked.labels, block.labels):
        same = np.flatnonzero(block.labels == label)
        ids, vectors = block.ids[same], block.vectors[same].astype(numbers)
        mine = np.flatnonzero(asked.labels == label)
        for start in range(0, len(mine), ANCHORS_PER_TREE):
            some = mine[start:start + ANCHORS_PER_TREE]

            def can_be_best(one: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                others = ids != asked.ids[some[one]]
                sure = low[others]
                least = np.partition(sure, -k)[-k] if len(sure) >= k else -np.inf
                return others & (high >= least)

            for one, look, scores in scored_along_tree(
                    asked.vectors[some].astype(numbers), asked.lengths[some], vectors,
                    block.lengths[same], can_be_best):
                for best, score in largest(scores[None], k) if len(look) else ():
                    found.append((asked.ids[some[one]], ids[look[best]], score.astype(np.int64)))
    return as_table(POSITIVE, found)


def _percent(score: int, share: int) -> int:
    """``share`` percent of a score, rounded down."""
    return score * share // 100


def negatives_in_block(anchors: pa.Table, rows: pa.Table, k: int, least_percent: int,
                       most_percent: int) -> pa.Table:
    """The ``k`` best rows of other labels within the window of each anchor's positives."""
    asked, block = _Side(anchors, by_label=True), _Side(rows)
    numbers = exact_type(asked.lengths, block.lengths)
    vectors = block.vectors.astype(numbers)
    positives = anchors.column("positives").take(pa.array(asked.order)).to_pylist()
    found: list[tuple] = []
    for start in range(0, len(asked.ids), ANCHORS_PER_TREE):
        some = slice(start, start + ANCHORS_PER_TREE)
        windows = [[(p["id"], p["score"], -_percent(-p["score"], least_percent),
                     _percent(p["score"], most_percent)) for p in own] for own in positives[some]]
        labels, ids = asked.labels[some], asked.ids[some]

        def in_a_window(one: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            inside = np.zeros(len(low), bool)
            for _, _, least, most in windows[one]:
                inside |= (high >= least) & (low <= most)
            return inside & (block.labels != labels[one])

        for one, look, scores in scored_along_tree(
                asked.vectors[some].astype(numbers), asked.lengths[some], vectors, block.lengths,
                in_a_window):
            for positive, positive_score, least, most in windows[one]:
                fits = np.where((scores >= least) & (scores <= most), scores, NOTHING)
                for best, score in largest(fits[None], k) if len(look) else ():
                    if score[0] > NOTHING:
                        found.append((ids[one], positive, positive_score, block.ids[look[best]],
                                      score.astype(np.int64)))
    return as_table(NEGATIVE, found)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   most_percent: int = MOST_PERCENT) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    Both sides come from ``vector_blocks.whole_vectors`` with the column ``label``; those
    without a label take no part. Positives are the best other rows of the anchor's label.
    Negatives have another label and a score from ``least_percent`` to ``most_percent`` of the
    positive's. Equal scores go to the smaller id. Where there are fewer, all are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    def find_positives(some: pa.Table, block: pa.Table) -> pa.Table:
        return positives_in_block(some, block, positives)

    def find_negatives(some: pa.Table, block: pa.Table) -> pa.Table:
        return negatives_in_block(some, block, negatives, least_percent, most_percent)

    columns = ["id", "label", "vector", "length"]
    rows = rows.where(F.col("label").isNotNull()).select(*columns)
    anchors = anchors.where(F.col("label").isNotNull()).select(*columns)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    # A positive below zero has no window.
    chosen = (against_blocks(anchors.withColumn("least", F.lit(None).cast("long")), rows,
                             find_positives, POSITIVE, ANCHORS_PER_BLOCK)
              .withColumn("rank", F.row_number().over(best))
              .where((F.col("rank") <= positives) & (F.col("score") >= 0))
              .groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("id", "score")).alias("positives"),
                   F.floor(F.min("score") * (least_percent / 100)).alias("least")))
    found = against_blocks(anchors.join(chosen, "id").checkpoint(), rows, find_negatives, NEGATIVE,
                           ANCHORS_PER_BLOCK)
    nearest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row: ``vec_id``, ``embedding`` and ``label``."""
    rows = whole_vectors(embeddings.where(F.col("label").isNotNull()), "vec_id", "embedding",
                         SCALE, "label")
    return hard_negatives(rows, rows.where(F.col("id") % ANCHOR_EVERY == 0))
