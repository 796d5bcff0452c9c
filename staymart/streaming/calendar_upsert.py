"""Streaming upsert of calendar rows into a table keyed by listing and night.

The stream appends every incoming row with a non-NULL key to a change log. The current table is
a versioned snapshot with one row per (listing_id, date), and each version lists the log files
that it merged. A run merges the files that no version lists: their row replaces the key's
current row, and new keys are inserted. If one run merges several rows of a key, the one of the
latest micro-batch wins (by its time), and within a batch the greatest by value, so the choice is
deterministic.

A run reads only new log files, but writes the whole current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.sources import schemas
from staymart.sources.storage import (job_folder, latest_version, read_table, record_version,
                                      unmerged_rows, write_table)
from staymart.streaming.arrivals import run_to_table

CHANGES_SCHEMA = ("listing_id bigint, date date, available string, price string, "
                  "batch_time timestamp")
KEY = ["listing_id", "date"]
COLUMNS = [*KEY, "available", "price"]


def stream_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows under ``root`` as a stream of newly landed files."""
    return (spark.readStream.schema(schemas.CALENDAR)
            .parquet(f"{root}/calendar*.parquet"))


def calendar_changes(calendar: DataFrame) -> DataFrame:
    """Keyed calendar rows stamped with the time of their micro-batch."""
    return (calendar.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
            .withColumn("batch_time", F.current_timestamp()))


def latest_per_night(changes: DataFrame) -> DataFrame:
    """One row per (listing_id, date): the latest batch's row, ties broken by value."""
    latest = F.max_by(F.struct("available", "price"),
                      F.struct("batch_time", "available", "price"))
    return changes.groupBy(*KEY).agg(latest.alias("row")).select(*KEY, "row.*")


def merge_changes(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Merge the new files of the change log into a new version of ``table``; return it."""
    fresh, files = unmerged_rows(spark, table, changes)
    version, path = latest_version(spark, table)
    if path is not None and not files:
        return read_table(spark, path).select(*COLUMNS)
    merged = latest_per_night(fresh)
    if path is not None:
        current = read_table(spark, path).select(*COLUMNS)
        merged = current.join(merged.select(*KEY), KEY, "left_anti").unionByName(merged)
    new_path = f"{table}/v{version + 1}"
    write_table(merged, new_path)
    record_version(spark, table, version + 1, new_path, files)
    return read_table(spark, new_path)


def calendar_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the calendar stream under ``root`` into a keyed table; return the table."""
    folder = job_folder(spark, root, "calendar_upserts")
    run_to_table(calendar_changes(stream_calendar(spark, root)), f"{folder}/changes",
                 f"{folder}/checkpoint")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{folder}/changes")
    return merge_changes(spark, f"{folder}/current", changes)
