"""Active guests and typical night prices over rolling periods, from one summary per day.

A day's guests are kept as a sketch for distinct counts and its night prices as a sketch for
quantiles. Sketches merge, so any range of dates is answered from the days in it, and new days
are added without touching old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.nights import priced_nights
from staymart.sources.extracts import read_extract
from staymart.sources.storage import job_folder, read_or_empty

GUEST_DAYS, PRICE_DAYS = 365, 28
# Sizes of the sketches: a standard error of 0.8 % in counts, and of 0.35 % in price ranks.
COUNT_BITS, PRICE_SIZE = 14, 800
DAY = "date date, measure string, sketch binary"
GUESTS, PRICES = "guests", "prices"


def daily_guests(reviews: DataFrame) -> DataFrame:
    """One sketch of the guests who wrote a review, per day with a review."""
    return (reviews.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.hll_sketch_agg("reviewer_id", F.lit(COUNT_BITS)).alias("sketch"))
            .select("date", F.lit(GUESTS).alias("measure"), "sketch"))


def daily_prices(calendar: DataFrame) -> DataFrame:
    """One sketch of the night prices of all listings, per day with a price."""
    return (priced_nights(calendar).groupBy("date")
            .agg(F.kll_sketch_agg_bigint(F.col("price").cast("long"), F.lit(PRICE_SIZE))
                 .alias("sketch"))
            .select("date", F.lit(PRICES).alias("measure"), "sketch"))


def add_days(days: DataFrame, table: str) -> DataFrame:
    """Append the days that ``table`` does not have yet, and return all of its days."""
    spark = days.sparkSession
    known = read_or_empty(spark, table, DAY).select("date", "measure")
    days.join(known, ["date", "measure"], "left_anti").write.mode("append").parquet(table)
    return spark.read.schema(DAY).parquet(table)


def _merged(measure: str) -> Column:
    """Aggregate: the estimate from all sketches of a measure."""
    if measure == GUESTS:
        return F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("sketch"),
                                            F.lit(0.5)).cast("double")


def over_range(days: DataFrame, measure: str, first: str, last: str) -> DataFrame:
    """The measure over all dates from ``first`` to ``last``, as the one value ``estimate``."""
    inside = (F.col("measure") == measure) & F.col("date").between(F.lit(first).cast("date"),
                                                                   F.lit(last).cast("date"))
    return days.where(inside).agg(_merged(measure).alias("estimate"))


def rolling(days: DataFrame, dates: DataFrame, measure: str, length: int) -> DataFrame:
    """The measure over the ``length`` days ending on each of ``dates``: ``date, estimate``.

    Sums over blocks of ``block`` days are merged first, so a date needs few sketches: whole
    blocks inside its period and single days at both ends.
    """
    block = max(2, round(length ** 0.5))
    number = F.datediff("date", F.lit("1970-01-01").cast("date"))
    own = days.where(F.col("measure") == measure).select(number.alias("day"), "sketch")
    merge = F.hll_union_agg("sketch") if measure == GUESTS else F.kll_merge_agg_bigint("sketch")
    blocks = (own.groupBy(F.floor(F.col("day") / block).alias("place"))
              .agg(merge.alias("sketch")).select(F.lit(True).alias("whole"), "place", "sketch"))
    parts = own.select(F.lit(False).alias("whole"), F.col("day").cast("long").alias("place"),
                       "sketch").unionByName(blocks).checkpoint()
    first, last = F.col("day") - length + 1, F.col("day")
    from_block, to_block = F.ceil(first / block), F.floor((last + 1) / block) - 1
    span = F.sequence(first.cast("long"), last.cast("long"))
    singles = F.filter(span, lambda d: (d < from_block * block) | (d >= (to_block + 1) * block))
    wholes = F.when(from_block <= to_block, F.sequence(from_block, to_block)).otherwise(
        F.array().cast("array<bigint>"))
    needed = (dates.select("date", number.alias("day"))
              .select("date", F.explode(F.concat(
                  F.transform(singles, lambda d: F.struct(F.lit(False).alias("whole"),
                                                          d.alias("place"))),
                  F.transform(wholes, lambda b: F.struct(F.lit(True).alias("whole"),
                                                         b.alias("place"))))).alias("part"))
              .select("date", "part.*"))
    return (needed.join(parts, ["whole", "place"]).groupBy("date")
            .agg(_merged(measure).alias("estimate")))


def market_pulse(spark: SparkSession, root: str) -> DataFrame:
    """Guests active in the past year and the median night price of the past four weeks, per date.

    The daily summaries stay under the job's folder; a later run adds the days that are new.
    """
    table = f"{job_folder(spark, root, 'market_pulse')}/days"
    guests = daily_guests(read_extract(spark, root, "reviews_details"))
    days = add_days(guests.unionByName(daily_prices(read_extract(spark, root, "calendar"))), table)
    dates = days.select("date").distinct()
    active = rolling(days, dates, GUESTS, GUEST_DAYS).withColumnRenamed("estimate", "active_guests")
    typical = rolling(days, dates, PRICES, PRICE_DAYS).withColumnRenamed("estimate",
                                                                         "typical_price")
    return (dates.join(active, "date", "left").join(typical, "date", "left")
            .select("date", F.coalesce("active_guests", F.lit(0.0)).alias("active_guests"),
                    "typical_price"))
