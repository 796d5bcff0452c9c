"""A lasting history of each listing's price, terms and host status across scrapes.

A *version* is a state that a listing held without change, with the date of the scrape that
first showed it and of the one that first showed another state or lacked the listing. Each
scrape entered adds one folder to the history: ``closed`` holds the versions that ended with it
and is never written again, ``open`` holds all versions that still hold. A folder counts
once it is listed, so a failed run leaves the history as it was.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.money import whole_money, whole_money_sql
from staymart.sources.extracts import read_extract
from staymart.sources.storage import (VERSIONS_SCHEMA, job_folder, read_or_empty, record_version,
                                      write_table)

STATE = ("name", "host_id", "price", "minimum_nights", "cancellation_policy", "host_is_superhost")
HISTORY_SCHEMA = ("listing_id bigint, valid_from date, valid_to date, name string, host_id bigint, "
                  "price int, minimum_nights int, cancellation_policy string, "
                  "host_is_superhost string")
# The scrapes kept side by side, oldest first, with the date each began.
SCRAPES = (("earlier_listings_details", datetime.date(2026, 5, 31)),
           ("listings_details", datetime.date(2026, 6, 28)))



def _states_sql(table: str) -> str:
    values = ", ".join(f"max({whole_money_sql(c) if c == 'price' else c}) AS {c}" for c in STATE)
    return f"SELECT id AS listing_id, {values} FROM {table} WHERE id IS NOT NULL GROUP BY id"


def _versions_sql(table: str, other: str, valid_from: str, valid_to: str, which: str) -> str:
    """States of one scrape that ``which`` selects, given whether the other shows the same."""
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in ("listing_id",) + STATE)
    return f"""
SELECT a.listing_id, {valid_from} AS valid_from, {valid_to} AS valid_to,
       {", ".join(f"a.{c}" for c in STATE)}
FROM (SELECT a.*, ({same}) AS same FROM ({_states_sql(table)}) a
      LEFT JOIN ({_states_sql(other)}) b ON a.listing_id = b.listing_id) a
WHERE {which}
"""


_FIRST, _SECOND = (f"DATE '{scraped}'" for _, scraped in SCRAPES)
LISTING_HISTORY_SQL = " UNION ALL ".join([
    _versions_sql(SCRAPES[0][0], SCRAPES[1][0], _FIRST, f"CASE WHEN NOT same THEN {_SECOND} END",
                  "true"),
    _versions_sql(SCRAPES[1][0], SCRAPES[0][0], _SECOND, "CAST(NULL AS DATE)", "NOT same")])


def listing_states(details: DataFrame) -> DataFrame:
    """One row per listing id of a scrape: the largest non-NULL value of each attribute."""
    values = [F.max(whole_money("price") if c == "price" else F.col(c)).alias(c) for c in STATE]
    return (details.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("listing_id")).agg(*values))


def _scrapes(spark: SparkSession, history: str) -> list:
    """The scrapes entered so far, oldest first; their version is the date as a number."""
    return read_or_empty(spark, f"{history}/versions", VERSIONS_SCHEMA).orderBy("version").collect()


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions of all listings, closed ones included."""
    entered = _scrapes(spark, history)
    if not entered:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    paths = [f"{s['path']}/closed" for s in entered] + [f"{entered[-1]['path']}/open"]
    return spark.read.schema(HISTORY_SCHEMA).parquet(*paths)


def enter_scrape(spark: SparkSession, history: str, details: DataFrame,
                 scraped: datetime.date) -> None:
    """Add a scrape to the history. One that is not newer than the last changes nothing."""
    entered, number = _scrapes(spark, history), int(scraped.strftime("%Y%m%d"))
    if entered and entered[-1]["version"] >= number:
        return
    held = (spark.read.schema(HISTORY_SCHEMA).parquet(f"{entered[-1]['path']}/open") if entered
            else spark.createDataFrame([], HISTORY_SCHEMA))
    old = held.select("listing_id", "valid_from", F.struct(*STATE).alias("old"))
    new = listing_states(details).select("listing_id", F.struct(*STATE).alias("new"))
    pairs = old.join(new, "listing_id", "full_outer")
    is_same = F.col("old").eqNullSafe(F.col("new"))
    day, path = F.lit(scraped), f"{history}/{number}-{uuid.uuid4().hex}"
    closed = (pairs.where(F.col("old").isNotNull() & ~is_same)
              .select("listing_id", "valid_from", day.alias("valid_to"), "old.*"))
    still_open = (pairs.where(F.col("new").isNotNull())
                  .select("listing_id", F.when(is_same, F.col("valid_from")).otherwise(day)
                          .alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "new.*"))
    write_table(closed, f"{path}/closed")
    write_table(still_open, f"{path}/open")
    record_version(spark, history, number, path)


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Enter the scrapes under ``root`` into their lasting history and return all of it."""
    history = job_folder(spark, root, "listing_history")
    for table, scraped in SCRAPES:
        enter_scrape(spark, history, read_extract(spark, root, table), scraped)
    return read_history(spark, history)
