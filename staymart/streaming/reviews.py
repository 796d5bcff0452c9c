"""Review delivery streams: pass each review once, and count reviews per listing and month.

Both streams keep their state in Spark's state store under a checkpoint and write through
the Parquet file sink, so each row lands exactly once across restarts. For very large review
volumes configure ``spark.sql.streaming.stateStore.providerClass`` with the RocksDB provider,
which keeps the seen-id state on local disk instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.sources import schemas
from staymart.sources.storage import (job_folder, latest_version, read_table, record_version,
                                      unmerged_rows, write_table)
from staymart.streaming.arrivals import run_to_table

MONTHLY_KEYS_SCHEMA = "listing_id bigint, year int, month int, id bigint"
MONTH = ["listing_id", "year", "month"]

REVIEWS_MONTHLY_COUNTS_SQL = """
SELECT listing_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT id) AS reviews
FROM reviews_details WHERE listing_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review text rows under ``root`` as a stream of newly landed files."""
    return (spark.readStream.schema(schemas.REVIEWS_DETAILS)
            .parquet(f"{root}/reviews_details*.parquet"))


def first_per_review(reviews: DataFrame) -> DataFrame:
    """Pass each non-NULL review id downstream once: the first row with it to arrive."""
    return reviews.where(F.col("id").isNotNull()).dropDuplicates(["id"])


def monthly_review_keys(reviews: DataFrame) -> DataFrame:
    """Each (listing, year, month, review id) once, whatever the delivery order or
    lateness."""
    return (reviews.where(F.col("listing_id").isNotNull() & F.col("date").isNotNull()
                          & F.col("id").isNotNull())
            .select("listing_id", F.year("date").alias("year"), F.month("date").alias("month"),
                    "id")
            .dropDuplicates(["listing_id", "year", "month", "id"]))


def merge_counts(spark: SparkSession, table: str, keys: DataFrame) -> DataFrame:
    """Add the new files of the key log to the counts in ``table``, as a new version.

    Each logged key is a review counted for the first time, so new counts are the old counts
    plus the per-month counts of the new keys.
    """
    fresh, files = unmerged_rows(spark, table, keys)
    version, path = latest_version(spark, table)
    if path is not None and not files:
        return read_table(spark, path)
    counts = fresh.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("reviews"))
    if path is not None:
        counts = (read_table(spark, path).unionByName(counts)
                  .groupBy(*MONTH).agg(F.sum("reviews").alias("reviews")))
    new_path = f"{table}/v{version + 1}"
    write_table(counts, new_path)
    record_version(spark, table, version + 1, new_path, files)
    return read_table(spark, new_path)


def reviews_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream review rows into a table holding each review id once; return the table."""
    folder = job_folder(spark, root, "reviews_stream_dedup")
    run_to_table(first_per_review(stream_reviews(spark, root)), f"{folder}/reviews",
                 f"{folder}/checkpoint")
    return spark.read.schema(schemas.REVIEWS_DETAILS).parquet(f"{folder}/reviews")


def reviews_stream_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream review rows and maintain distinct review counts per listing and month.

    The stream appends each (listing, month, review id) once to a key log, so repeats and
    late rows of any age never count twice; each run then adds the newly logged keys to the
    versioned counts table and returns it.
    """
    folder = job_folder(spark, root, "review_monthly_counts")
    run_to_table(monthly_review_keys(stream_reviews(spark, root)), f"{folder}/keys",
                 f"{folder}/checkpoint")
    keys = spark.read.schema(MONTHLY_KEYS_SCHEMA).parquet(f"{folder}/keys")
    return merge_counts(spark, f"{folder}/counts", keys)
