"""Per-night and per-listing facts derived from the raw extracts.

A *night* is one (listing_id, date) of the calendar. Repeated and conflicting calendar rows of
a night are folded with one partial-then-final aggregate:

* status: ``booked`` if any row says ``f`` (after trimming and lower-casing), else ``free``
  if any says ``t``, else ``unknown``;
* price: the largest whole-unit price among the rows, NULL if none parses.

A listing can appear with several rows in the details extract; attributes that reports need
once per listing (base price, capacity, cities) are folded the same way. Each fold yields at
most one row per night or per listing, so later windows over a listing's nights are bounded
by its date span, however many raw rows a listing has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.money import whole_money, whole_money_sql
from staymart.functions.text import norm_city, norm_flag

NIGHTS_SQL = f"""
SELECT listing_id, date,
       CASE WHEN max(CASE WHEN lower(trim(available)) = 'f' THEN 1 ELSE 0 END) = 1 THEN 'booked'
            WHEN max(CASE WHEN lower(trim(available)) = 't' THEN 1 ELSE 0 END) = 1 THEN 'free'
            ELSE 'unknown' END AS status,
       max({whole_money_sql('price')}) AS price
FROM calendar WHERE date IS NOT NULL GROUP BY listing_id, date
"""


def night_status(calendar: DataFrame) -> DataFrame:
    """One row per night with a date: listing_id, date, status, price (whole units)."""
    flag = norm_flag("available")
    folded = (calendar.where(F.col("date").isNotNull())
              .groupBy("listing_id", "date")
              .agg(F.max((flag == "f").cast("int")).alias("any_booked"),
                   F.max((flag == "t").cast("int")).alias("any_free"),
                   F.max(whole_money("price")).alias("price")))
    status = (F.when(F.col("any_booked") == 1, "booked")
              .when(F.col("any_free") == 1, "free")
              .otherwise("unknown"))
    return folded.select("listing_id", "date", status.alias("status"), "price")


def priced_nights(calendar: DataFrame) -> DataFrame:
    """Nights that carry a price: listing_id, date, price."""
    return (calendar.where(F.col("date").isNotNull())
            .groupBy("listing_id", "date")
            .agg(F.max(whole_money("price")).alias("price"))
            .where(F.col("price").isNotNull()))


def listing_cities(details: DataFrame) -> DataFrame:
    """Distinct (listing_id, city) with the city trimmed and lower-cased, non-NULL."""
    return (details.select(F.col("id").alias("listing_id"), norm_city("city").alias("city"))
            .where(F.col("city").isNotNull())
            .distinct())


def listing_base_prices(details: DataFrame) -> DataFrame:
    """Largest whole-unit base price per listing id; listings without one are left out."""
    return (details.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("listing_id"))
            .agg(F.max(whole_money("price")).alias("price"))
            .where(F.col("price").isNotNull()))


def listing_neighbourhoods(details: DataFrame) -> DataFrame:
    """Distinct (listing_id, neighbourhood) from ``neighbourhood_cleansed`` as written."""
    return (details.where(F.col("id").isNotNull() & F.col("neighbourhood_cleansed").isNotNull())
            .select(F.col("id").alias("listing_id"),
                    F.col("neighbourhood_cleansed").alias("neighbourhood"))
            .distinct())


def neighbourhood_listing_prices(details: DataFrame) -> DataFrame:
    """Each listing's base price in each of its neighbourhoods: neighbourhood, listing_id, price."""
    return listing_neighbourhoods(details).join(listing_base_prices(details), "listing_id")
