"""Incremental refresh of a published star schema from a new snapshot.

Instead of rebuilding every table, the refresh finds the listings whose input rows changed
and rebuilds only their rows:

1. Fingerprint each listing per source: an order-independent sum of 64-bit hashes of its
   cleaned rows (calendar, listing summary, details, reviews matched on review id and on
   listing id), with the row count. Fingerprints of the published version are stored beside
   it, so only the new snapshot is hashed.
2. A listing changed when any of its source fingerprints differs, appears or disappears.
3. The changed listings' dimension and fact rows are rebuilt from the new snapshot with the
   star builders; their surrogate keys are offset past the largest key of the published
   version, so kept and new keys never collide. All other rows are carried over unchanged,
   keys included.
4. The result is written as a new complete version ``<namespace>/v<N>``, recorded in a small
   version log only after every table is written, so readers never see a half-merged star.

Every step is a join, anti-join or aggregate keyed by listing id; the changed set is a
DataFrame, never collected. Change detection relies on 64-bit hashes: a change is missed only
if two different row multisets of one listing hash to the same sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.clean import (clean_calendar, clean_details, clean_listings,
                                      clean_reviews_details)
from staymart.plans import star
from staymart.sources.extracts import read_extract
from staymart.sources.storage import latest_version, read_table, record_version, write_table

FINGERPRINT = "fingerprints"

# Surrogate key column of each keyed dimension.
KEYS = {"dimCalendar": "calendar_id", "dimReviews": "review_id", "dimListing": "dimListingid",
        "dimRoom": "room_id", "dimLocation": "location_id"}


def current_version(spark: SparkSession, namespace: str) -> tuple[int, str | None]:
    """The newest complete version of the star schema and its folder (0, None if none)."""
    return latest_version(spark, namespace)


def _row_digest(df: DataFrame, key: str, source: str) -> DataFrame:
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return (df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("listing_id"))
            .agg(F.sum(row_hash.cast("decimal(38,0)")).alias("digest"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit(source)))


def listing_fingerprints(calendar_clean: DataFrame, listings_clean: DataFrame,
                         details_clean: DataFrame, reviews_clean: DataFrame) -> DataFrame:
    """Per listing and source: digest (sum of row hashes) and row count."""
    parts = [_row_digest(calendar_clean, "listing_id", "calendar"),
             _row_digest(listings_clean, "id", "listings"),
             _row_digest(details_clean, "id", "listings_details"),
             _row_digest(reviews_clean, "id", "reviews_by_id"),
             _row_digest(reviews_clean, "listing_id", "reviews_by_listing")]
    return reduce(DataFrame.unionByName, parts)


def changed_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Listing ids whose fingerprint differs, appears or disappears in any source."""
    both = old.alias("o").join(new.alias("n"), ["listing_id", "source"], "full_outer")
    differs = ~(F.col("o.digest").eqNullSafe(F.col("n.digest"))
                & F.col("o.rows").eqNullSafe(F.col("n.rows")))
    return both.where(differs).select("listing_id").distinct()


def _clean_inputs(spark: SparkSession, root: str, fmt: str, stage: str) -> dict[str, DataFrame]:
    """Cleaned inputs, each written once under ``stage`` and read back from there."""
    cleaned = {"calendar": clean_calendar(read_extract(spark, root, "calendar", fmt)),
               "listings": clean_listings(read_extract(spark, root, "listings", fmt)),
               "details": clean_details(read_extract(spark, root, "listings_details", fmt)),
               "reviews": clean_reviews_details(read_extract(spark, root, "reviews_details",
                                                             fmt))}
    for name, df in cleaned.items():
        write_table(df, f"{stage}/{name}")
    return {name: read_table(spark, f"{stage}/{name}") for name in cleaned}


def publish_full(spark: SparkSession, root: str, namespace: str, review_key: str = "id",
                 fmt: str = "parquet") -> int:
    """Build the whole star schema as the next version, with its fingerprints."""
    version, _ = current_version(spark, namespace)
    path = f"{namespace}/v{version + 1}"
    built = star.publish_star(spark, root, path, review_key=review_key, fmt=fmt)
    write_table(listing_fingerprints(built["clean_calendar"], built["clean_listings"],
                                     built["clean_listings_details"],
                                     built["clean_reviews_details"]), f"{path}/{FINGERPRINT}")
    record_version(spark, namespace, version + 1, path)
    return version + 1


def refresh_incrementally(spark: SparkSession, root: str, namespace: str,
                          review_key: str = "id", fmt: str = "parquet") -> DataFrame:
    """Merge the snapshot under ``root`` into the newest version of ``namespace``.

    Publishes a full build when no version exists yet, and writes no new version when no
    listing changed. Returns one row per table: table_name, row_count, rebuilt_rows (rows of
    changed listings) and version.
    """
    version, old_path = current_version(spark, namespace)
    if old_path is None:
        version = publish_full(spark, root, namespace, review_key, fmt)
        _, path = current_version(spark, namespace)
        tables = {n: read_table(spark, f"{path}/{n}") for n in star.TABLES}
        return _summary(tables, tables, version)

    path = f"{namespace}/v{version + 1}"
    inputs = _clean_inputs(spark, root, fmt, f"{path}/staging/clean")
    fingerprints = listing_fingerprints(inputs["calendar"], inputs["listings"],
                                        inputs["details"], inputs["reviews"])
    write_table(fingerprints, f"{path}/{FINGERPRINT}")
    new_prints = read_table(spark, f"{path}/{FINGERPRINT}")
    old_prints = read_table(spark, f"{old_path}/{FINGERPRINT}")
    write_table(changed_listings(old_prints, new_prints), f"{path}/staging/changed")
    changed = read_table(spark, f"{path}/staging/changed")
    if changed.isEmpty():
        tables = {n: read_table(spark, f"{old_path}/{n}") for n in star.TABLES}
        return _summary(tables, {n: tables[n].limit(0) for n in star.TABLES}, version)

    def only_changed(df, col):
        return df.join(changed.withColumnRenamed("listing_id", col), col, "left_semi")

    calendar = only_changed(inputs["calendar"], "listing_id")
    listings = only_changed(inputs["listings"], "id")
    details = only_changed(inputs["details"], "id")
    reviews = only_changed(inputs["reviews"], review_key)
    old = {n: read_table(spark, f"{old_path}/{n}") for n in star.TABLES}

    offsets = {}
    for name, key in KEYS.items():
        offsets[key] = F.lit(old[name].select(F.coalesce(F.max(key), F.lit(-1)) + 1).scalar())
    rebuilt = {
        "dimCalendar": star.calendar_dimension(calendar),
        "dimReviews": star.reviews_dimension(listings, details, reviews,
                                             f"{path}/staging/review_join", review_key),
        "dimListing": star.listing_dimension(listings, details),
        "dimHost": star.host_dimension(details),
        "dimRoom": star.room_dimension(details),
        "dimLocation": star.location_dimension(details),
    }
    merged, fresh = {}, {}
    for name in star.DIMENSIONS:
        new_rows = rebuilt[name]
        if name in KEYS:
            new_rows = new_rows.withColumn(KEYS[name], F.col(KEYS[name]) + offsets[KEYS[name]])
        write_table(new_rows, f"{path}/staging/{name}")
        fresh[name] = read_table(spark, f"{path}/staging/{name}")
        kept = old[name].join(changed, "listing_id", "left_anti").select(*old[name].columns)
        write_table(kept.unionByName(fresh[name]), f"{path}/{name}")
        merged[name] = read_table(spark, f"{path}/{name}")

    new_fact = star.fact_rows(fresh, details, f"{path}/staging/fact_join")
    write_table(new_fact, f"{path}/staging/fact_table", **star.FACT_DICTIONARY)
    fresh["fact_table"] = read_table(spark, f"{path}/staging/fact_table")
    kept_fact = (old["fact_table"].join(changed.withColumnRenamed("listing_id", "fact_id"),
                                        "fact_id", "left_anti")
                 .select(*old["fact_table"].columns))
    write_table(kept_fact.unionByName(fresh["fact_table"]), f"{path}/fact_table",
                **star.FACT_DICTIONARY)
    merged["fact_table"] = read_table(spark, f"{path}/fact_table")
    record_version(spark, namespace, version + 1, path)
    return _summary(merged, fresh, version + 1)


def _summary(tables: dict[str, DataFrame], fresh: dict[str, DataFrame],
             version: int) -> DataFrame:
    rows = []
    for name in star.TABLES:
        rebuilt = fresh[name].select(F.count(F.lit(1))).scalar()
        rows.append(tables[name].agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("table_name"), "row_count",
                            rebuilt.alias("rebuilt_rows"), F.lit(version).alias("version")))
    return reduce(DataFrame.unionByName, rows)
