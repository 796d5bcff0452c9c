"""Cleaning of the raw extracts: money parsing, date parts and removal of repeated rows.

Removing repeated rows compares every column and treats NULLs as equal; it does not make
ids unique, so a listing can keep several conflicting rows. The order of steps matters and is
kept as the build defines it:

* the calendar parses money *before* removing repeats, so ``$59.00`` and ``$59.99`` on one
  night merge under the whole-unit parse;
* listing details drop unused columns and remove repeats *before* parsing money, so the same
  pair survives there as two rows with equal parsed prices.

``dropDuplicates`` plans a partial (map-side) and a final hash aggregate, so repeated rows
are merged before the shuffle and no single key can concentrate the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.money import money_parser
from staymart.sources import schemas


def clean_calendar(calendar: DataFrame, money: str = "whole") -> DataFrame:
    """Parse price, append month, day and year of the night, then drop repeated rows.

    Columns: listing_id, date, available, price, month, day, year.
    """
    parse = money_parser(money)
    parsed = calendar.withColumns({
        "price": parse(F.col("price")),
        "month": F.month("date"),
        "day": F.dayofmonth("date"),
        "year": F.year("date"),
    })
    return parsed.dropDuplicates()


def clean_listings(listings: DataFrame) -> DataFrame:
    """Distinct rows of the listing summary over all sixteen columns."""
    return listings.dropDuplicates()


def narrow_details(details: DataFrame) -> DataFrame:
    """The 81 listing-detail columns the build keeps, in declared order."""
    return details.drop(*schemas.DETAILS_DROPPED)


def clean_details(details: DataFrame, money: str = "whole") -> DataFrame:
    """Narrow to 81 columns, drop repeated rows, then parse the six money columns in place."""
    parse = money_parser(money)
    deduped = narrow_details(details).dropDuplicates()
    return deduped.withColumns({c: parse(F.col(c)) for c in schemas.DETAILS_MONEY})


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per listing and day with reviews."""
    return reviews.dropDuplicates()


def clean_reviews_details(reviews_details: DataFrame) -> DataFrame:
    """Distinct rows of the review text extract over all six columns, compared exactly."""
    return reviews_details.dropDuplicates()
