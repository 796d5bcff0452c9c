"""Recognise properties across two scrapes without their listing ids.

Listings that share a telling combination of attributes are compared attribute by attribute. How
much an agreement or a disagreement counts is learned without labelled pairs: chance agreement
from listings paired at random, agreement of equal properties by expectation-maximisation over
the compared pairs. Every attribute adds its weight to the odds that both are one property.

Pairs are counted by pattern of agreement first. There are at most three to the power of the
number of attributes, whatever the number of listings, so the learning itself is small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.sources.extracts import read_extract
from staymart.sources.storage import cut_lineage, job_folder

# Attributes compared. Rounded coordinates tell buildings apart.
ATTRIBUTES = ("name", "summary", "description", "place", "host_id", "property", "size", "amenities",
              "price")
# Listings are compared if they agree in all attributes of one of these.
SHARED = (("place", "size"), ("host_id", "name"), ("description", "property"),
          ("summary", "host_id"))
# Random partners per listing, to learn how often attributes agree by chance.
RANDOM_PARTNERS = 20
LEAST_PROBABILITY = 0.5
ROUNDS = 200
# Keeps every probability away from 0 and 1, as if one more pair of each kind had been seen.
ONE_MORE = 1.0


def profiles(details: DataFrame) -> DataFrame:
    """One row per listing, with the largest value of each attribute: ``id``, attributes, ``row``.

    ``row`` numbers the listings for the comparison, which does not see their ids.
    """
    def text(name: str) -> Column:
        return F.nullif(F.lower(F.trim(name)), F.lit(""))

    def together(*names: str) -> Column:
        known = F.greatest(*[F.col(name).isNull().cast("int") for name in names]) == 0
        return F.when(known, F.concat_ws("|", *names))

    rounded = details.withColumns({name: F.round(F.col(name).cast("double"), 4)
                                   for name in ("latitude", "longitude")})
    values = {"name": text("name"), "summary": text("summary"), "description": text("description"),
              "place": together("latitude", "longitude"), "host_id": F.col("host_id").cast("string"),
              "property": together("property_type", "room_type"),
              "size": together("accommodates", "bedrooms", "beds"), "amenities": text("amenities"),
              "price": text("price")}
    folded = (rounded.where(F.col("id").isNotNull()).groupBy("id")
              .agg(*[F.max(values[name]).alias(name) for name in ATTRIBUTES]))
    # Long texts are compared by their hashes.
    return (folded.select("id", *[F.when(F.col(name).isNotNull(), F.xxhash64(name)).alias(name)
                                  for name in ATTRIBUTES])
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())


def _compared(earlier: DataFrame, later: DataFrame, keys: Column) -> DataFrame:
    """Pairs of rows that share one of their ``keys``, with the pattern of their agreement.

    In a pattern, each attribute is 1 if both values are equal, 0 if not, and -1 if one is NULL.
    """
    sides = [side.select("row", F.explode(keys).alias("key")) for side in (earlier, later)]
    pairs = (sides[0].withColumnRenamed("row", "a").join(sides[1].withColumnRenamed("row", "b"), "key")
             .select("a", "b").distinct())
    first, second = (side.select(F.col("row").alias(name), F.struct(*ATTRIBUTES).alias(f"{name}_is"))
                     for side, name in ((earlier, "a"), (later, "b")))
    agreement = F.array(*[F.coalesce((F.col(f"a_is.{name}") == F.col(f"b_is.{name}")).cast("int"),
                                     F.lit(-1)) for name in ATTRIBUTES])
    return pairs.join(first, "a").join(second, "b").select("a", "b", agreement.alias("pattern"))


def _counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of agreement and how many pairs have each."""
    rows = pairs.groupBy("pattern").agg(F.count(F.lit(1)).alias("pairs")).collect()
    return (np.array([r["pattern"] for r in rows]).reshape(-1, len(ATTRIBUTES)),
            np.array([r["pairs"] for r in rows], np.float64))


def _agreeing(patterns: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Share of pairs that agree in each attribute, among those where both values are known."""
    agree, known = pairs @ (patterns == 1), pairs @ (patterns >= 0)
    return (agree + ONE_MORE) / (known + 2 * ONE_MORE)


def learned_weights(patterns: np.ndarray, pairs: np.ndarray,
                    by_chance: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log odds of a match, and what agreement and disagreement in each attribute add to them."""
    share, if_same = 0.5, np.full(len(ATTRIBUTES), 0.9)
    for _ in range(ROUNDS):
        agree, differ = np.log(if_same / by_chance), np.log((1 - if_same) / (1 - by_chance))
        odds = np.log(share / (1 - share)) + (patterns == 1) @ agree + (patterns == 0) @ differ
        same = pairs / (1 + np.exp(-np.clip(odds, -500, 500)))
        before, if_same = if_same, _agreeing(patterns, same)
        share = (same.sum() + ONE_MORE) / (pairs.sum() + 2 * ONE_MORE)
        if np.abs(before - if_same).max() < 1e-9:
            break
    return (float(np.log(share / (1 - share))), np.log(if_same / by_chance),
            np.log((1 - if_same) / (1 - by_chance)))


def one_to_one(scored: DataFrame) -> DataFrame:
    """Pairs such that each ``a`` and each ``b`` has one partner at most, likely ones first.

    Each round keeps the pairs that are the best for both of their sides and drops what they
    exclude. Equal odds are put in a random order, so rounds stay few.
    """
    order = F.struct(F.col("odds"), F.xxhash64("a", "b"))
    left, chosen = scored.withColumn("order", order).checkpoint(), None
    while not left.isEmpty():
        best = left.select("*", *[F.max("order").over(Window.partitionBy(side)).alias(f"best_{side}")
                                  for side in ("a", "b")])
        kept = (best.where((F.col("order") == F.col("best_a")) & (F.col("order") == F.col("best_b")))
                .select("a", "b", "odds").checkpoint())
        chosen = kept if chosen is None else chosen.union(kept)
        left = (left.join(kept.select("a"), "a", "left_anti")
                .join(kept.select("b"), "b", "left_anti").checkpoint())
    return scored.select("a", "b", "odds").limit(0) if chosen is None else chosen


def linked(earlier: DataFrame, later: DataFrame, folder: str) -> DataFrame:
    """Listings of two details extracts that are one property: ids and ``probability``.

    The learned weight of each attribute is written to ``weights`` under ``folder``.
    """
    spark, old, new = earlier.sparkSession, profiles(earlier), profiles(later)
    keys = F.array_compact(F.array(*[
        F.when(F.greatest(*[F.col(name).isNull().cast("int") for name in names]) == 0,
               F.xxhash64(F.lit(number), *names)) for number, names in enumerate(SHARED)]))
    pairs = _compared(old, new, keys).checkpoint()
    # As many random numbers as give each listing the wanted number of partners.
    numbers = max(1, new.count() // RANDOM_PARTNERS)
    random_key = F.array(F.pmod(F.xxhash64("row", *ATTRIBUTES), F.lit(numbers)))
    by_chance = _agreeing(*_counted(_compared(old, new, random_key)))
    start, agree, differ = learned_weights(*_counted(pairs), by_chance)
    cut_lineage(spark, spark.createDataFrame(
        [(name, float(a), float(d)) for name, a, d in zip(ATTRIBUTES, agree, differ)],
        "attribute string, agreement double, disagreement double"), f"{folder}/weights")

    odds = sum((F.when(F.col("pattern")[i] == 1, float(agree[i]))
                .when(F.col("pattern")[i] == 0, float(differ[i])).otherwise(0.0)
                for i in range(len(ATTRIBUTES))), F.lit(start))
    likely = (pairs.select("a", "b", odds.alias("odds"))
              .where(1 / (1 + F.exp(-F.col("odds"))) >= LEAST_PROBABILITY))
    return (one_to_one(likely)
            .join(old.select(F.col("row").alias("a"), F.col("id").alias("earlier_id")), "a")
            .join(new.select(F.col("row").alias("b"), F.col("id").alias("listing_id")), "b")
            .select("earlier_id", "listing_id", (1 / (1 + F.exp(-F.col("odds")))).alias("probability")))


def relisted_properties(spark: SparkSession, root: str) -> DataFrame:
    """Properties of the earlier scrape found again in the current one, under any id."""
    earlier, later = (read_extract(spark, root, name)
                      for name in ("earlier_listings_details", "listings_details"))
    return linked(earlier, later, job_folder(spark, root, "relisted_properties"))
