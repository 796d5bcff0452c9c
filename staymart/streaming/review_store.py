"""A review store keyed by review id, updated by merging deliveries of review rows.

Each merge keeps one row per id: ids not yet stored are inserted and stored ids are replaced
by the delivered row. When a delivery holds several rows of one id, the largest row by value
wins, so a merge is deterministic and rerunning it on the same delivery changes nothing.

The store is a series of complete versions ``<store>/v<N>`` plus a small version log
``<store>/versions``; a version is listed only after it is fully written, so readers always
see a whole version and a failed merge leaves the previous one current. A merge that would
not change any row writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.sources import schemas
from staymart.sources.storage import job_folder, latest_version, record_version, write_table
from staymart.sources.extracts import read_extract

COLUMNS = ("id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments")


def current_version(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The newest complete version number and its folder (0 and None when empty)."""
    return latest_version(spark, store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of the store (empty when nothing was merged yet)."""
    _, path = current_version(spark, store)
    if path is None:
        return spark.createDataFrame([], schemas.REVIEWS_DETAILS).select(*COLUMNS)
    return spark.read.parquet(path).select(*COLUMNS)


def latest_per_id(delivery: DataFrame) -> DataFrame:
    """One row per non-NULL review id of a delivery: the largest row by value."""
    row = F.struct(*[F.col(c) for c in COLUMNS if c != "id"])
    return (delivery.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max(row).alias("row")).select("id", "row.*"))


def merge_reviews(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Upsert ``delivery`` into the store; return the current rows afterwards."""
    version, _ = current_version(spark, store)
    current = read_store(spark, store)
    incoming = latest_per_id(delivery).select(*COLUMNS)
    if incoming.subtract(current).isEmpty():
        return current
    merged = current.join(incoming.select("id"), "id", "left_anti").unionByName(incoming)
    path = f"{store}/v{version + 1}"
    write_table(merged, path)
    record_version(spark, store, version + 1, path)
    return spark.read.parquet(path).select(*COLUMNS)


def review_store_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the review text extract under ``root`` into its keyed store; return the store."""
    store = job_folder(spark, root, "review_store_merge")
    return merge_reviews(spark, store, read_extract(spark, root, "reviews_details"))
