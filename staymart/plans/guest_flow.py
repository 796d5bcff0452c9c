"""Influence of listings in the flow of guests between them.

A guest who stays at one listing and next at another makes a move. Influence is passed along
moves and damped, so that a listing is influential if it draws guests from influential ones.

Listings that no guest moves on from give their influence to all alike. That only scales the
others, so the rounds leave it out and the result is scaled to a sum of 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.sources.extracts import read_extract

DAMPING = 0.85
# Rounds end once no listing changes by more than this share of itself.
TOLERANCE = 1e-7
# Rounds run as one job, between checkpoints.
ROUNDS_AT_ONCE = 5


def guest_moves(visits: DataFrame) -> DataFrame:
    """Moves between listings, counted: ``origin, target, moves``.

    ``visits`` has distinct rows of ``reviewer_id, date, listing_id``. Visits are put in order
    within each day, and then day by day, so no task needs more of a guest than one day's
    visits or one row per day.
    """
    in_day = Window.partitionBy("reviewer_id", "date").orderBy("listing_id")
    same_day = visits.select(F.col("listing_id").alias("origin"),
                             F.lead("listing_id").over(in_day).alias("target"))
    days = visits.groupBy("reviewer_id", "date").agg(F.min("listing_id").alias("first"),
                                                     F.max("listing_id").alias("origin"))
    by_day = Window.partitionBy("reviewer_id").orderBy("date")
    next_day = days.select("origin", F.lead("first").over(by_day).alias("target"))
    return (same_day.unionByName(next_day).where(F.col("origin") != F.col("target"))
            .groupBy("origin", "target").agg(F.count(F.lit(1)).alias("moves")))


def influence(listings: DataFrame, moves: DataFrame) -> DataFrame:
    """Influence of each of ``listings``, above 0 and 1 in all: ``listing_id, influence``.

    ``moves`` has ``origin, target, share``, the share of the origin's moves. Influence only
    grows from round to round, by a factor of ``DAMPING`` less each time, so the rounds end.
    """
    current = listings.select("listing_id", F.lit(1.0).alias("value"),
                              F.lit(0.0).alias("before")).checkpoint()
    while not current.where(F.col("value") - F.col("before") > TOLERANCE * F.col("value")).isEmpty():
        for _ in range(ROUNDS_AT_ONCE):
            passed_on = (moves.join(current, F.col("origin") == F.col("listing_id"))
                         .groupBy(F.col("target").alias("listing_id"))
                         .agg(F.sum(F.col("share") * F.col("value")).alias("drawn")))
            current = (current.join(passed_on, "listing_id", "left")
                       .select("listing_id", (1 + DAMPING * F.coalesce("drawn", F.lit(0.0)))
                               .alias("new"), F.col("value").alias("before"))
                       .withColumnRenamed("new", "value"))
        current = current.checkpoint()
    total = current.agg(F.sum("value")).scalar()
    return current.select("listing_id", (F.col("value") / total).alias("influence"))


def guest_flow_influence(spark: SparkSession, root: str) -> DataFrame:
    """Moves to and from every reviewed listing, and its influence in the flow of guests."""
    visits = (read_extract(spark, root, "reviews_details")
              .select("reviewer_id", "date", "listing_id").dropna().distinct().checkpoint())
    moves = guest_moves(visits).checkpoint()
    leaving = moves.groupBy(F.col("origin").alias("listing_id")).agg(F.sum("moves").alias("moves_out"))
    coming = moves.groupBy(F.col("target").alias("listing_id")).agg(F.sum("moves").alias("moves_in"))
    counted = (visits.select("listing_id").distinct().join(coming, "listing_id", "left")
               .join(leaving, "listing_id", "left").na.fill(0).checkpoint())
    shares = (moves.join(leaving, F.col("origin") == F.col("listing_id"))
              .select("origin", "target", (F.col("moves") / F.col("moves_out")).alias("share"))
              .checkpoint())
    return (counted.join(influence(counted, shares), "listing_id")
            .select("listing_id", "moves_in", "moves_out", "influence"))
