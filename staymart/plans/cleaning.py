"""Cleaning and inspection jobs over the raw extracts.

Each job takes ``(spark, root)``, reads the extracts it needs under ``root`` and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over tables named as
the extracts; the test suite runs both and compares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.money import exact_money, exact_money_sql, whole_money, whole_money_sql
from staymart.operators import clean
from staymart.sources import schemas
from staymart.sources.extracts import read_extract

# Listing whose nightly prices are spot-checked: the one with the most review activity.
SPOT_CHECK_LISTING = 10000017

# Rows shown by a preview.
PREVIEW_ROWS = 20

CLEAN_CALENDAR_SQL = f"""
SELECT DISTINCT listing_id, date, available, {whole_money_sql('price')} AS price,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(year(date) AS INTEGER) AS year
FROM calendar
"""

CLEAN_CALENDAR_EXACT_SQL = f"""
SELECT DISTINCT listing_id, date, available, {exact_money_sql('price')} AS price,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(year(date) AS INTEGER) AS year
FROM calendar
"""

CLEAN_LISTINGS_SQL = "SELECT DISTINCT * FROM listings"

CLEAN_LISTINGS_DETAILS_SQL = f"""
SELECT * REPLACE ({", ".join(f"{whole_money_sql(c)} AS {c}" for c in schemas.DETAILS_MONEY)})
FROM (SELECT DISTINCT * EXCLUDE ({", ".join(schemas.DETAILS_DROPPED)}) FROM listings_details) d
"""

CLEAN_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

CLEAN_REVIEWS_DETAILS_SQL = "SELECT DISTINCT * FROM reviews_details"

LOAD_NEIGHBOURHOODS_SQL = "SELECT * FROM neighbourhoods"

CALENDAR_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM calendar"

DISTINCT_FIRST_REVIEW_DATES_SQL = (
    "SELECT count(DISTINCT first_review) AS dates FROM listings_details")

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_CALENDAR_SQL}) c
ORDER BY listing_id NULLS FIRST, date NULLS FIRST, available NULLS FIRST, price NULLS FIRST
LIMIT {PREVIEW_ROWS}
"""

LISTING_NIGHTLY_PRICES_SQL = f"""
SELECT DISTINCT listing_id, date, available, price FROM ({CLEAN_CALENDAR_SQL}) c
WHERE listing_id = {SPOT_CHECK_LISTING}
"""

_MONEY_TEXTS_SQL = " UNION ALL ".join(
    ["SELECT 'calendar.price' AS source, price AS raw FROM calendar"]
    + [f"SELECT 'listings_details.{c}', {c} FROM listings_details" for c in schemas.DETAILS_MONEY])

PARSE_MONEY_WHOLE_SQL = f"""
SELECT raw, {whole_money_sql('raw')} AS amount
FROM (SELECT DISTINCT raw FROM ({_MONEY_TEXTS_SQL}) m WHERE raw IS NOT NULL) d
"""

PARSE_MONEY_EXACT_SQL = f"""
SELECT raw, {exact_money_sql('raw')} AS amount
FROM (SELECT DISTINCT raw FROM ({_MONEY_TEXTS_SQL}) m WHERE raw IS NOT NULL) d
"""

PRICE_PARSE_FAILURES_SQL = f"""
SELECT source, raw, count(*) AS rows,
       {whole_money_sql('raw')} IS NULL AS whole_null,
       {exact_money_sql('raw')} IS NULL AS exact_null
FROM ({_MONEY_TEXTS_SQL}) m
WHERE raw IS NOT NULL
GROUP BY source, raw
HAVING {whole_money_sql('raw')} IS NULL OR {exact_money_sql('raw')} IS NULL
"""


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar with whole-unit prices and date parts, repeated rows removed."""
    return clean.clean_calendar(read_extract(spark, root, "calendar"), "whole")


def clean_calendar_exact(spark: SparkSession, root: str) -> DataFrame:
    """Calendar with exact decimal prices and date parts, repeated rows removed."""
    return clean.clean_calendar(read_extract(spark, root, "calendar"), "exact")


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing summary without rows repeated in all sixteen columns."""
    return clean.clean_listings(read_extract(spark, root, "listings"))


def clean_listings_details(spark: SparkSession, root: str) -> DataFrame:
    """The wide listing extract narrowed to 81 columns, repeats removed, money parsed."""
    return clean.clean_details(read_extract(spark, root, "listings_details"), "whole")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing and day with reviews."""
    return clean.clean_reviews(read_extract(spark, root, "reviews"))


def clean_reviews_details(spark: SparkSession, root: str) -> DataFrame:
    """Review texts without rows repeated in all six columns."""
    return clean.clean_reviews_details(read_extract(spark, root, "reviews_details"))


def load_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """The neighbourhood list as delivered, repeated rows included."""
    return read_extract(spark, root, "neighbourhoods")


def calendar_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw calendar rows before any cleaning, as one row."""
    return read_extract(spark, root, "calendar").select(F.count(F.lit(1)).alias("rows"))


def distinct_first_review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of distinct first-review dates in the cleaned wide listing extract.

    Removing repeated rows never changes the set of values a column holds, so the count is
    taken over the raw column and the scan reads that one column only.
    """
    details = read_extract(spark, root, "listings_details")
    return details.select(F.count_distinct("first_review").alias("dates"))


def preview_rows(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` cleaned calendar rows in a total order, NULLs first, for inspection."""
    cleaned = clean.clean_calendar(read_extract(spark, root, "calendar"), "whole")
    order = [F.col(c).asc_nulls_first() for c in ("listing_id", "date", "available", "price")]
    return cleaned.orderBy(*order).limit(n)


def listing_nightly_prices(spark: SparkSession, root: str,
                           listing_id: int = SPOT_CHECK_LISTING) -> DataFrame:
    """One listing's cleaned nightly calendar rows: listing_id, date, available, price.

    The listing filter is applied to the raw rows, where it reaches the Parquet scan;
    cleaning never changes ``listing_id``, so the result is the same.
    """
    calendar = read_extract(spark, root, "calendar").where(F.col("listing_id") == listing_id)
    return (clean.clean_calendar(calendar, "whole")
            .select("listing_id", "date", "available", "price"))


def money_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL money text with its source column: source, raw."""
    calendar = read_extract(spark, root, "calendar")
    details = read_extract(spark, root, "listings_details")
    parts = [calendar.select(F.lit("calendar.price").alias("source"), F.col("price").alias("raw"))]
    parts += [details.select(F.lit(f"listings_details.{c}").alias("source"),
                             F.col(c).alias("raw")) for c in schemas.DETAILS_MONEY]
    return reduce(DataFrame.unionByName, parts).where(F.col("raw").isNotNull())


def parse_money_whole(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct money text with its whole-unit value."""
    texts = money_texts(spark, root).select("raw").distinct()
    return texts.select("raw", whole_money("raw").alias("amount"))


def parse_money_exact(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct money text with its exact decimal value."""
    texts = money_texts(spark, root).select("raw").distinct()
    return texts.select("raw", exact_money("raw").alias("amount"))


def price_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Money texts per source column that one of the parsers cannot read, with row counts."""
    counted = money_texts(spark, root).groupBy("source", "raw").agg(F.count(F.lit(1)).alias("rows"))
    flagged = counted.select("source", "raw", "rows",
                             whole_money("raw").isNull().alias("whole_null"),
                             exact_money("raw").isNull().alias("exact_null"))
    return flagged.where(F.col("whole_null") | F.col("exact_null"))
