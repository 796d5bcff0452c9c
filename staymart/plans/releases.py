"""Star schema releases: all seven tables change together, and earlier ones stay readable.

Every release is built into a folder of its own, which nobody reads until it is complete. One row
appended to the table ``switches`` then makes it current, for all its tables at once. A build that
fails appends nothing, so the release before it stays in force. To return to an earlier
release, another row names it again; no table is copied or changed for that.

Readers ask :func:`released_tables` once and keep what they get, which is always of one release.
Releases are published one at a time.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.plans import star
from staymart.plans.star import TABLES, publish_star, table_counts
from staymart.sources.extracts import read_extract
from staymart.sources.storage import job_folder, read_or_empty, read_table

SWITCHES_SCHEMA = "switch int, version int, path string"
# The day that the earlier scrape was made: reviews after it are not part of it.
EARLIER_SCRAPE = datetime.date(2026, 5, 31)

_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({rows}) t"
    for name, rows in (
        ("dimCalendar", star.DIM_CALENDAR_ROWS_SQL), ("dimReviews", star.DIM_REVIEWS_ROWS_SQL),
        ("dimListing", star.DIM_LISTING_ROWS_SQL), ("dimHost", star.DIM_HOST_SQL),
        ("dimRoom", star.DIM_ROOM_ROWS_SQL), ("dimLocation", star.DIM_LOCATION_ROWS_SQL),
        ("fact_table", star.FACT_ROWS_SQL)))

VERSIONED_STAR_RELEASE_SQL = f"""
SELECT 1 AS version, table_name, row_count, false AS is_current FROM (
    WITH calendar AS (SELECT * FROM earlier_calendar),
    listings AS (SELECT * FROM earlier_listings),
    listings_details AS (SELECT * FROM earlier_listings_details),
    reviews_details AS (SELECT * FROM main.reviews_details
                        WHERE date IS NULL OR date <= DATE '{EARLIER_SCRAPE}')
    {_TABLE_COUNTS_SQL})
UNION ALL
SELECT 2, table_name, row_count, true FROM ({_TABLE_COUNTS_SQL})
"""


def switches(spark: SparkSession, folder: str) -> DataFrame:
    """Every switch to a release, numbered from 1: switch, version, path."""
    return read_or_empty(spark, f"{folder}/switches", SWITCHES_SCHEMA)


def _latest(spark: SparkSession, folder: str, version: int | None = None):
    rows = switches(spark, folder)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    return rows.orderBy(F.col("switch").desc()).first()


def current_release(spark: SparkSession, folder: str) -> int | None:
    """The version now in force, or None before the first release."""
    latest = _latest(spark, folder)
    return latest and latest["version"]


def _switch(spark: SparkSession, folder: str, version: int, path: str) -> None:
    latest = _latest(spark, folder)
    row = ((latest["switch"] if latest else 0) + 1, version, path)
    spark.createDataFrame([row], SWITCHES_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/switches")


def release(spark: SparkSession, folder: str, build: Callable[[str], object]) -> int:
    """Let ``build`` write all tables to the folder it is given, then make them current.

    Returns the new version. If ``build`` fails, its error is passed on and nothing changes.
    """
    path = f"{folder}/release-{uuid.uuid4().hex}"
    build(path)
    newest = switches(spark, folder).agg(F.max("version")).first()[0] or 0
    _switch(spark, folder, newest + 1, path)
    return newest + 1


def make_current(spark: SparkSession, folder: str, version: int) -> None:
    """Put an earlier (or later) release in force again, for all its tables at once."""
    named = _latest(spark, folder, version)
    if named is None:
        raise ValueError(f"there is no release {version}")
    _switch(spark, folder, version, named["path"])


def released_tables(spark: SparkSession, folder: str,
                    version: int | None = None) -> dict[str, DataFrame]:
    """The seven star tables of one release, by default of the one in force."""
    named = _latest(spark, folder, version)
    if named is None:
        raise ValueError("nothing is released yet" if version is None
                         else f"there is no release {version}")
    return {name: read_table(spark, f"{named['path']}/{name}") for name in TABLES}


def release_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every table of every release: version, table_name, row_count, is_current."""
    current = current_release(spark, folder)
    versions = [r["version"] for r in
                switches(spark, folder).select("version").distinct().orderBy("version").collect()]
    counts = [table_counts(released_tables(spark, folder, version)).select(
        F.lit(version).alias("version"), "table_name", "row_count",
        F.lit(version == current).alias("is_current")) for version in versions]
    return reduce(DataFrame.unionByName, counts)


def earlier_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An extract as the earlier scrape had it.

    Calendar and listings were kept; reviews are those written until then, or without a date.
    """
    if name in ("calendar", "listings", "listings_details"):
        return read_extract(spark, root, f"earlier_{name}")
    rows = read_extract(spark, root, name)
    if name in ("reviews", "reviews_details"):
        return rows.where(F.col("date").isNull() | (F.col("date") <= F.lit(EARLIER_SCRAPE)))
    return rows


def versioned_star_release(spark: SparkSession, root: str) -> DataFrame:
    """Release the star of the earlier scrape, then that of the current one; count both."""
    folder = f"{job_folder(spark, root, 'releases')}/{uuid.uuid4().hex}"
    release(spark, folder, lambda path: publish_star(
        spark, root, path, extract=lambda name: earlier_extract(spark, root, name)))
    release(spark, folder, lambda path: publish_star(spark, root, path))
    return release_counts(spark, folder)
