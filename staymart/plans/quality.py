"""Data quality jobs: validate a snapshot before building, quarantine rows that cannot reach
any table, profile every column, find conflicting listing attributes and predict fact fan-out.
"""

from __future__ import annotations

import logging
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.text import display_null
from staymart.operators.clean import (clean_calendar, clean_details, clean_listings,
                                      clean_reviews_details)
from staymart.sources import schemas
from staymart.sources.extracts import read_extract
from staymart.sources.storage import job_folder, read_table, write_table

log = logging.getLogger(__name__)

# Rows that can reach no table: those without a listing id, or without a date where the
# extract is keyed by date.
INVALID_WHEN = {
    "calendar": "listing_id IS NULL OR date IS NULL",
    "listings": "id IS NULL",
    "listings_details": "id IS NULL",
    "reviews": "listing_id IS NULL OR date IS NULL",
    "reviews_details": "listing_id IS NULL OR date IS NULL",
}

# Same-named listing attributes carried by both listing extracts.
SHARED_ATTRIBUTES = ("name", "minimum_nights", "availability_365", "number_of_reviews")

QUARANTINE_INVALID_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT ({w})) AS kept, "
    f"count(*) FILTER (WHERE {w}) AS quarantined FROM {t}"
    for t, w in INVALID_WHEN.items())

def _values_sql(table: str) -> str:
    """Distinct values per id and attribute as a sorted list, with NULL marked."""
    rows = " UNION ALL ".join(
        f"SELECT id, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM {table}"
        for a in SHARED_ATTRIBUTES)
    return (f"SELECT id, attribute, list_sort(list(DISTINCT {{'shown': coalesce(value, 'NULL'), "
            f"'missing': value IS NULL}})) AS found FROM ({rows}) WHERE id IS NOT NULL GROUP BY 1, 2")


LISTING_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT a.id AS listing_id, a.attribute,
       array_to_string(list_transform(a.found, lambda x: x.shown), ' | ') AS listings_values,
       array_to_string(list_transform(b.found, lambda x: x.shown), ' | ') AS details_values
FROM ({_values_sql('listings')}) a JOIN ({_values_sql('listings_details')}) b
  ON a.id = b.id AND a.attribute = b.attribute
WHERE a.found <> b.found
"""


def quarantine_invalid_rows(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Split each extract into valid rows and quarantined rows; report the counts.

    Each extract is read once and written once, partitioned by validity: invalid rows land
    unchanged in ``<job>/<table>/valid=false`` (the quarantine table) and valid rows in
    ``<job>/<table>/valid=true``. The counts are read back from the written tables.
    """
    target = job_folder(spark, root, "quarantine_invalid_rows")
    counts = []
    for name, invalid in INVALID_WHEN.items():
        raw = read_extract(spark, root, name, fmt)
        flagged = raw.withColumn("valid", ~F.coalesce(F.expr(invalid), F.lit(False)))
        flagged.write.mode("overwrite").partitionBy("valid").parquet(f"{target}/{name}")
        stored = spark.read.schema(f"{schemas.SOURCES[name]}, valid boolean").parquet(
            f"{target}/{name}")
        counts.append(stored.agg(F.count_if(F.col("valid")).alias("kept"),
                                 F.count_if(~F.col("valid")).alias("quarantined"))
                      .select(F.lit(name).alias("table_name"), "kept", "quarantined"))
    return reduce(DataFrame.unionByName, counts)


def quarantined_rows(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """The rows of one extract that quarantine_invalid_rows set aside, unchanged."""
    target = job_folder(spark, root, "quarantine_invalid_rows")
    stored = spark.read.schema(f"{schemas.SOURCES[table_name]}, valid boolean").parquet(
        f"{target}/{table_name}")
    return stored.where(~F.col("valid")).drop("valid")


def profile_extract(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values for every column of one table.

    Columns are unpivoted to (column, value-as-text) pairs so one aggregation covers them all;
    floats are normalised so that 0.0 and -0.0 count as one value.
    """
    def as_text(field):
        c = F.col(field.name)
        if field.dataType.typeName() in ("float", "double"):
            c = c + F.lit(0.0).cast(field.dataType)
        return c.cast("string")

    texts = df.select(*[as_text(f).alias(f.name) for f in df.schema.fields])
    long = texts.unpivot([], texts.columns, "column_name", "value")
    profile = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"))
    return profile.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                          "distinct_values")


def raw_extract_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per extract and column: rows, NULLs and exact distinct values."""
    parts = [profile_extract(read_extract(spark, root, name), name) for name in schemas.EXTRACTS]
    return reduce(DataFrame.unionByName, parts)


def _attribute_values(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Distinct values of each shared attribute, sorted, with NULL marked as its own value."""
    values = [F.struct(F.lit(a).alias("attribute"), display_null(a).alias("shown"),
                       F.col(a).isNull().alias("missing")) for a in SHARED_ATTRIBUTES]
    return (df.select(F.col(id_col).alias("listing_id"), F.explode(F.array(*values)).alias("v"))
            .join(ids, "listing_id")
            .groupBy("listing_id", "v.attribute")
            .agg(F.array_sort(F.collect_set(F.struct("v.shown", "v.missing"))).alias("values")))


def listing_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose two extracts disagree on name, minimum nights, availability or reviews.

    Values are compared as sets, in which NULL differs from every text, and reported sorted
    and joined with `` | ``, with NULL shown as ``NULL``.
    """
    listings = read_extract(spark, root, "listings")
    details = read_extract(spark, root, "listings_details")
    ids = (listings.select(F.col("id").alias("listing_id")).where(F.col("listing_id").isNotNull())
           .distinct()
           .join(details.select(F.col("id").alias("listing_id")).distinct(), "listing_id"))
    a = _attribute_values(listings, "id", ids).withColumnRenamed("values", "a")
    b = _attribute_values(details, "id", ids).withColumnRenamed("values", "b")
    return (a.join(b, ["listing_id", "attribute"]).where(F.col("a") != F.col("b"))
            .select("listing_id", "attribute",
                    F.array_join("a.shown", " | ").alias("listings_values"),
                    F.array_join("b.shown", " | ").alias("details_values")))


def listing_fanout(calendar_clean: DataFrame, listings_clean: DataFrame,
                   details_clean: DataFrame, reviews_clean: DataFrame) -> DataFrame:
    """Per listing id: cleaned row counts of each input and the fact rows they will produce."""
    def per(df, col, name):
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("listing_id"))
                .agg(F.count(F.lit(1)).alias(name)))

    counts = (per(listings_clean, "id", "listings_rows")
              .join(per(details_clean, "id", "details_rows"), "listing_id", "full_outer")
              .join(per(calendar_clean, "listing_id", "calendar_rows"), "listing_id", "full_outer")
              .join(per(reviews_clean, "id", "reviews_by_id"), "listing_id", "full_outer")
              .join(per(reviews_clean, "listing_id", "reviews_by_listing"), "listing_id",
                    "full_outer")
              .na.fill(0))
    l, d, c = F.col("listings_rows"), F.col("details_rows"), F.col("calendar_rows")
    common = c * l * l * F.pow(d, 6).cast("bigint")
    return (counts.where((l > 1) | (d > 1))
            .select("listing_id", "calendar_rows", "listings_rows", "details_rows",
                    "reviews_by_id", "reviews_by_listing",
                    (common * F.col("reviews_by_id")).alias("fact_rows_as_written"),
                    (common * F.col("reviews_by_listing")).alias("fact_rows_by_listing")))


def listing_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose repeated rows multiply fact rows, with predicted fact row counts.

    Writes the audit to shared storage, warns with the number of such listings and returns
    the stored audit.
    """
    audit = listing_fanout(clean_calendar(read_extract(spark, root, "calendar")),
                           clean_listings(read_extract(spark, root, "listings")),
                           clean_details(read_extract(spark, root, "listings_details")),
                           clean_reviews_details(read_extract(spark, root, "reviews_details")))
    path = job_folder(spark, root, "listing_fanout_audit")
    write_table(audit, path)
    stored = read_table(spark, path)
    n = stored.count()
    if n:
        message = (f"{n} listings have repeated listings or details rows that multiply "
                   "their fact rows")
        log.warning(message)
        warnings.warn(message, RuntimeWarning, stacklevel=2)
    return stored


RAW_EXTRACT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, ddl in schemas.EXTRACTS.items() for c in schemas.column_names(ddl))

LISTING_FANOUT_AUDIT_SQL = """
WITH c AS (SELECT listing_id, count(*) AS n FROM (
             SELECT DISTINCT listing_id, date, available,
               (CASE WHEN regexp_full_match(trim(replace(price, '$', '')),
                        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                     THEN TRY_CAST(regexp_extract(trim(replace(price, '$', '')), '^([+-]?)', 1) ||
                          coalesce(nullif(regexp_extract(trim(replace(price, '$', '')),
                                   '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END) AS p
             FROM calendar) WHERE listing_id IS NOT NULL GROUP BY 1),
l AS (SELECT id AS listing_id, count(*) AS n FROM (SELECT DISTINCT * FROM listings)
      WHERE id IS NOT NULL GROUP BY 1),
d AS (SELECT id AS listing_id, count(*) AS n FROM (
        SELECT DISTINCT * EXCLUDE (neighborhood_overview, notes, interaction, thumbnail_url,
          medium_url, picture_url, xl_picture_url, host_url, host_since, host_location,
          host_about, host_thumbnail_url, host_picture_url, neighbourhood_group_cleansed,
          require_guest_profile_picture) FROM listings_details)
      WHERE id IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT * FROM reviews_details),
ri AS (SELECT id AS listing_id, count(*) AS n FROM r WHERE id IS NOT NULL GROUP BY 1),
rl AS (SELECT listing_id, count(*) AS n FROM r WHERE listing_id IS NOT NULL GROUP BY 1),
ids AS (SELECT listing_id FROM l UNION SELECT listing_id FROM d)
SELECT ids.listing_id, coalesce(c.n, 0) AS calendar_rows, coalesce(l.n, 0) AS listings_rows,
       coalesce(d.n, 0) AS details_rows, coalesce(ri.n, 0) AS reviews_by_id,
       coalesce(rl.n, 0) AS reviews_by_listing,
       CAST(coalesce(c.n, 0) * coalesce(l.n, 0) * coalesce(l.n, 0) * pow(coalesce(d.n, 0), 6)
            * coalesce(ri.n, 0) AS BIGINT) AS fact_rows_as_written,
       CAST(coalesce(c.n, 0) * coalesce(l.n, 0) * coalesce(l.n, 0) * pow(coalesce(d.n, 0), 6)
            * coalesce(rl.n, 0) AS BIGINT) AS fact_rows_by_listing
FROM ids LEFT JOIN c USING (listing_id) LEFT JOIN l USING (listing_id)
LEFT JOIN d USING (listing_id) LEFT JOIN ri USING (listing_id) LEFT JOIN rl USING (listing_id)
WHERE coalesce(l.n, 0) > 1 OR coalesce(d.n, 0) > 1
"""
