"""Listing, host and neighbourhood reports over the wide listing extract.

A listing may have several rows in the details extract; per-listing values (base price,
capacity, long-stay flag) are folded first, then grouped by neighbourhood, city, room type or
host. Every grouping uses partial aggregation, and exact distinct counts are planned as a
two-level aggregate, so a host or neighbourhood holding a large share of listings is spread
over many tasks. Ranks inside a neighbourhood are computed from price histograms (one row per
neighbourhood and distinct price), not from a window over all of a neighbourhood's listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.geo import grid_cell, has_position
from staymart.functions.money import whole_money, whole_money_sql
from staymart.functions.text import (amenity_items, norm_city, norm_flag, verification_items)
from staymart.operators.clean import clean_details
from staymart.operators.nights import (listing_base_prices, listing_cities,
                                       neighbourhood_listing_prices)
from staymart.operators.density import density_clusters
from staymart.operators.nearest import nearest_points
from staymart.operators.proximity import pairs_within
from staymart.operators.skew import ROWS_PER_TASK, skew_join
from staymart.sources.extracts import read_extract
from staymart.sources.storage import job_folder

# Listings ranked by top_hosts_by_listings.
TOP_HOSTS = 20
# Minimum stay, in nights, from which a listing counts as long-stay.
LONG_STAY_NIGHTS = 28
# Ratio to the neighbourhood median beyond which a base price is an outlier.
OUTLIER_RATIO = 5
# Radius in metres for neighbouring listings.
NEIGHBOUR_RADIUS_M = 100.0
# Listings are near each other within this distance, and dense from so many near ones on.
CLUSTER_RADIUS_M = 1000.0
CLUSTER_LEAST_NEAR = 3
# Nearest listings of the same kind that a listing's price is compared with.
COMPARABLES = 10
# Grid cells per degree for density maps.
GRID_CELLS_PER_DEGREE = 100

LISTING_PRICES_SQL = f"""
SELECT id AS listing_id, max({whole_money_sql('price')}) AS price
FROM listings_details WHERE id IS NOT NULL GROUP BY id
HAVING max({whole_money_sql('price')}) IS NOT NULL
"""

NEIGHBOURHOOD_PRICES_SQL = f"""
SELECT n.neighbourhood, n.listing_id, p.price FROM
  (SELECT DISTINCT id AS listing_id, neighbourhood_cleansed AS neighbourhood
   FROM listings_details WHERE id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL) n
  JOIN ({LISTING_PRICES_SQL}) p ON n.listing_id = p.listing_id
"""

NEIGHBOURHOOD_PRICE_SUMMARY_SQL = f"""
SELECT neighbourhood, count(*) AS listings, avg(price) AS avg_price,
       CAST(median(price) AS DOUBLE) AS median_price
FROM ({NEIGHBOURHOOD_PRICES_SQL}) np GROUP BY neighbourhood
"""

PRICE_OUTLIERS_SQL = f"""
WITH np AS ({NEIGHBOURHOOD_PRICES_SQL}),
m AS (SELECT neighbourhood, CAST(median(price) AS DOUBLE) AS median_price FROM np GROUP BY 1)
SELECT np.listing_id, np.neighbourhood, np.price, m.median_price
FROM np JOIN m ON np.neighbourhood = m.neighbourhood
WHERE np.price > {OUTLIER_RATIO} * m.median_price OR np.price * {OUTLIER_RATIO} < m.median_price
"""

LISTING_PRICE_RANK_IN_NEIGHBOURHOOD_SQL = f"""
SELECT neighbourhood, listing_id, price,
       CAST(rank() OVER (PARTITION BY neighbourhood ORDER BY price DESC) AS INTEGER) AS price_rank
FROM ({NEIGHBOURHOOD_PRICES_SQL}) np
"""

HOST_PORTFOLIO_SQL = """
WITH r AS (SELECT * FROM listings_details WHERE id IS NOT NULL AND host_id IS NOT NULL),
cap AS (SELECT id, max(accommodates) AS cap FROM r GROUP BY id),
l AS (SELECT host_id, r.id, any_value(cap.cap) AS cap,
             bool_or(coalesce(lower(trim(host_is_superhost)) = 't', false)) AS sh
      FROM r JOIN cap ON r.id = cap.id GROUP BY host_id, r.id),
h AS (SELECT host_id, count(*) AS listings, CAST(sum(coalesce(cap, 0)) AS BIGINT) AS capacity,
             bool_or(sh) AS superhost FROM l GROUP BY host_id),
c AS (SELECT host_id, count(DISTINCT lower(trim(city))) AS cities FROM r GROUP BY host_id)
SELECT h.host_id, h.listings, h.capacity, coalesce(c.cities, 0) AS cities, h.superhost
FROM h LEFT JOIN c ON h.host_id = c.host_id
"""

TOP_HOSTS_BY_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listings DESC, host_id) AS INTEGER) AS rank,
       host_id, host_name, listings
FROM (SELECT host_id, min(host_name) AS host_name, count(DISTINCT id) AS listings
      FROM listings_details WHERE host_id IS NOT NULL GROUP BY host_id)
ORDER BY listings DESC, host_id LIMIT {TOP_HOSTS}
"""

_CLEAN_DETAILS_ROWS_SQL = """
SELECT DISTINCT * EXCLUDE (neighborhood_overview, notes, interaction, thumbnail_url, medium_url,
    picture_url, xl_picture_url, host_url, host_since, host_location, host_about,
    host_thumbnail_url, host_picture_url, neighbourhood_group_cleansed,
    require_guest_profile_picture)
FROM listings_details
"""

SUPERHOST_REVIEW_SCORES_SQL = f"""
SELECT CASE lower(trim(host_is_superhost)) WHEN 't' THEN 't' WHEN 'f' THEN 'f'
            ELSE 'unknown' END AS superhost,
       count(DISTINCT id) AS listings, count(review_scores_rating) AS rated_rows,
       avg(review_scores_rating) AS avg_rating
FROM ({_CLEAN_DETAILS_ROWS_SQL}) d GROUP BY 1
"""

ROOM_TYPE_MIX_BY_CITY_SQL = """
WITH t AS (SELECT DISTINCT id, lower(trim(city)) AS city, room_type FROM listings_details
           WHERE city IS NOT NULL AND room_type IS NOT NULL AND id IS NOT NULL),
g AS (SELECT city, room_type, count(*) AS listings FROM t GROUP BY 1, 2),
c AS (SELECT city, count(DISTINCT id) AS total FROM t GROUP BY 1)
SELECT g.city, g.room_type, g.listings, CAST(g.listings AS DOUBLE) / c.total AS share
FROM g JOIN c ON g.city = c.city
"""

PRICE_PER_GUEST_SQL = f"""
WITH l AS (SELECT id, max({whole_money_sql('price')}) AS price, max(accommodates) AS acc
           FROM listings_details WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT DISTINCT id, room_type FROM listings_details
      WHERE id IS NOT NULL AND room_type IS NOT NULL)
SELECT r.room_type, count(*) AS listings, avg(CAST(l.price AS DOUBLE) / l.acc) AS avg_price_per_guest
FROM r JOIN l ON r.id = l.id
WHERE l.price IS NOT NULL AND l.acc IS NOT NULL AND l.acc > 0
GROUP BY r.room_type
"""

UNLICENSED_LISTINGS_SQL = """
SELECT DISTINCT id AS listing_id, host_id FROM listings_details
WHERE id IS NOT NULL AND host_id IS NOT NULL AND lower(trim(requires_license)) = 't'
  AND (license IS NULL OR trim(license) = '')
"""

HOST_RESPONSE_PROFILE_SQL = """
WITH r AS (
  SELECT host_id, coalesce(host_response_time, 'NULL') AS response_time,
         max(CASE WHEN regexp_full_match(trim(host_response_rate), '[0-9]+%')
                  THEN TRY_CAST(rtrim(trim(host_response_rate), '%') AS BIGINT) END) AS rate
  FROM listings_details WHERE host_id IS NOT NULL GROUP BY 1, 2)
SELECT response_time, count(DISTINCT host_id) AS hosts, avg(rate) AS avg_rate
FROM r GROUP BY response_time
"""

LONG_STAY_SHARE_SQL = f"""
WITH f AS (SELECT id, bool_or(coalesce(minimum_nights >= {LONG_STAY_NIGHTS}, false)) AS long_stay
           FROM listings_details WHERE id IS NOT NULL GROUP BY id),
c AS (SELECT DISTINCT id, lower(trim(city)) AS city FROM listings_details
      WHERE id IS NOT NULL AND city IS NOT NULL)
SELECT c.city, count(*) AS listings, count(*) FILTER (WHERE f.long_stay) AS long_stay,
       CAST(count(*) FILTER (WHERE f.long_stay) AS DOUBLE) / count(*) AS share
FROM c JOIN f ON c.id = f.id GROUP BY c.city
"""

GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(CAST(latitude AS DOUBLE) * {GRID_CELLS_PER_DEGREE}) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(longitude AS DOUBLE) * {GRID_CELLS_PER_DEGREE}) AS INTEGER) AS cell_lon,
       count(DISTINCT id) AS listings
FROM listings_details
WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
"""

LISTINGS_WITHIN_RADIUS_SQL = f"""
WITH p AS (SELECT DISTINCT id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
           FROM listings_details
           WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
             AND NOT (latitude = 0 AND longitude = 0)),
d AS (SELECT a.id AS listing_a, b.id AS listing_b,
             2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
      FROM p a JOIN p b ON a.id < b.id)
SELECT listing_a, listing_b, min(distance_m) AS distance_m FROM d
WHERE distance_m <= {NEIGHBOUR_RADIUS_M} GROUP BY 1, 2
"""

COMPARABLE_LISTINGS_SQL = f"""
WITH p AS (SELECT DISTINCT id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
           FROM listings_details
           WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
             AND NOT (latitude = 0 AND longitude = 0)),
l AS (SELECT id, max({whole_money_sql('price')}) AS price, max(room_type) AS room_type,
             max(accommodates) AS accommodates
      FROM listings_details WHERE id IS NOT NULL GROUP BY id),
d AS (SELECT a.id, b.id AS other, any_value(a.price) AS price, any_value(b.price) AS other_price,
             min(2 * 6371008.8 * asin(sqrt(least(1.0,
               pow(sin(radians(q.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(q.lat))
                 * pow(sin(radians(q.lon - p.lon) / 2), 2))))) AS distance_m
      FROM l a JOIN l b ON a.room_type = b.room_type AND a.accommodates = b.accommodates
                       AND a.id <> b.id AND b.price IS NOT NULL
      JOIN p ON p.id = a.id JOIN p q ON q.id = b.id GROUP BY a.id, b.id),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(distance_m, 5), other) AS place
      FROM d)
SELECT id AS listing_id, any_value(price) AS price, CAST(count(*) AS INTEGER) AS comparables,
       median(CAST(other_price AS DOUBLE)) AS median_price, max(distance_m) AS farthest_m
FROM n WHERE place <= {COMPARABLES} GROUP BY id
"""

DUPLICATE_LISTING_CANDIDATES_SQL = """
WITH n AS (SELECT DISTINCT id, host_id, lower(trim(name)) AS name FROM listings_details
           WHERE id IS NOT NULL AND host_id IS NOT NULL AND name IS NOT NULL)
SELECT DISTINCT a.id AS listing_a, b.id AS listing_b, a.host_id, a.name
FROM n a JOIN n b ON a.host_id = b.host_id AND a.name = b.name AND a.id < b.id
"""

NEIGHBOURHOOD_REVIEW_SCORES_SQL = f"""
SELECT neighbourhood_cleansed AS neighbourhood, count(DISTINCT id) AS listings,
       avg(review_scores_rating) AS avg_rating, avg(review_scores_location) AS avg_location
FROM ({_CLEAN_DETAILS_ROWS_SQL}) d
WHERE neighbourhood_cleansed IS NOT NULL GROUP BY 1
"""

NEIGHBOURHOOD_COVERAGE_SQL = """
WITH listed AS (SELECT DISTINCT trim(neighbourhood) AS neighbourhood FROM neighbourhoods
                WHERE neighbourhood IS NOT NULL),
used AS (SELECT trim(neighbourhood_cleansed) AS neighbourhood, count(DISTINCT id) AS listings
         FROM listings_details WHERE neighbourhood_cleansed IS NOT NULL GROUP BY 1)
SELECT coalesce(u.neighbourhood, l.neighbourhood) AS neighbourhood,
       CASE WHEN l.neighbourhood IS NULL THEN 'unlisted' ELSE 'unused' END AS status,
       coalesce(u.listings, 0) AS listings
FROM used u FULL OUTER JOIN listed l ON u.neighbourhood = l.neighbourhood
WHERE u.neighbourhood IS NULL OR l.neighbourhood IS NULL
"""

AMENITY_FREQUENCY_SQL = """
WITH a AS (SELECT id, regexp_replace(amenities, '^\\{|\\}$', '', 'g') AS inner_text
           FROM listings_details WHERE id IS NOT NULL AND amenities IS NOT NULL),
items AS (SELECT DISTINCT id, regexp_replace(item, '^[ "]+|[ "]+$', '', 'g') AS amenity
          FROM (SELECT id, unnest(regexp_extract_all(inner_text, '("[^"]*"|[^,"])+')) AS item
                FROM a))
SELECT amenity, count(*) AS listings,
       CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT id) FROM a) AS share
FROM items WHERE amenity <> '' GROUP BY amenity
"""

HOST_VERIFICATION_COUNTS_SQL = """
WITH v AS (SELECT host_id, regexp_replace(host_verifications, '^\\[|\\]$', '', 'g') AS inner_text
           FROM listings_details
           WHERE host_id IS NOT NULL AND host_verifications IS NOT NULL
             AND host_verifications <> 'None'),
items AS (SELECT DISTINCT host_id, regexp_replace(item, '^[ '']+|[ '']+$', '', 'g') AS method
          FROM (SELECT host_id, unnest(string_split(inner_text, ',')) AS item FROM v))
SELECT method, count(*) AS hosts FROM items WHERE method <> '' GROUP BY method
"""


def _details(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "listings_details")


def neighbourhood_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listings, mean and median base price per canonical neighbourhood."""
    prices = neighbourhood_listing_prices(_details(spark, root))
    return prices.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price"),
        F.median("price").cast("double").alias("median_price"))


def price_outliers(spark: SparkSession, root: str, ratio: int = OUTLIER_RATIO) -> DataFrame:
    """Listings priced more than ``ratio`` times above or below their neighbourhood median."""
    prices = neighbourhood_listing_prices(_details(spark, root))
    medians = prices.groupBy("neighbourhood").agg(
        F.median("price").cast("double").alias("median_price"))
    return (prices.join(medians, "neighbourhood")
            .where((F.col("price") > ratio * F.col("median_price"))
                   | (F.col("price") * ratio < F.col("median_price")))
            .select("listing_id", "neighbourhood", "price", "median_price"))


def listing_price_rank_in_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each listing's base price in its neighbourhood, most expensive first.

    The rank is 1 plus the number of the neighbourhood's listings priced higher. It is read
    from a histogram of (neighbourhood, price) counts, whose window runs over distinct prices,
    and joined back to the listings, so a neighbourhood holding many listings never has to be
    sorted by one task.
    """
    prices = neighbourhood_listing_prices(_details(spark, root))
    histogram = prices.groupBy("neighbourhood", "price").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("neighbourhood").orderBy(F.col("price").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "neighbourhood", "price",
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("price_rank"))
    return prices.join(ranks, ["neighbourhood", "price"]).select(
        "neighbourhood", "listing_id", "price", "price_rank")


def host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per host: listings, total guest capacity, cities covered and superhost status.

    A listing's capacity is its largest accommodates over all its rows; a listing shown under
    two hosts counts for both.
    """
    rows = _details(spark, root).where(F.col("id").isNotNull() & F.col("host_id").isNotNull())
    capacity = rows.groupBy("id").agg(F.max("accommodates").alias("capacity"))
    per_listing = (rows.groupBy("host_id", "id")
                   .agg(F.max(F.coalesce(norm_flag("host_is_superhost") == "t", F.lit(False)))
                        .alias("superhost"))
                   .join(capacity, "id"))
    per_host = per_listing.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.coalesce("capacity", F.lit(0))).cast("bigint").alias("capacity"),
        F.max("superhost").alias("superhost"))
    cities = rows.groupBy("host_id").agg(F.count_distinct(norm_city("city")).alias("cities"))
    return (per_host.join(cities, "host_id", "left")
            .select("host_id", "listings", "capacity",
                    F.coalesce("cities", F.lit(0)).alias("cities"), "superhost"))


def top_hosts_by_listings(spark: SparkSession, root: str, k: int = TOP_HOSTS) -> DataFrame:
    """The ``k`` hosts with the most listings, ranked; ties broken by host id."""
    hosts = (_details(spark, root).where(F.col("host_id").isNotNull())
             .groupBy("host_id")
             .agg(F.min("host_name").alias("host_name"),
                  F.count_distinct("id").alias("listings")))
    top = hosts.orderBy(F.col("listings").desc(), F.col("host_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("listings").desc(), F.col("host_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "host_id", "host_name", "listings")


def superhost_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Listings, rated rows and mean rating for superhost, other and unknown listings."""
    details = clean_details(_details(spark, root))
    flag = norm_flag("host_is_superhost")
    group = F.when(flag.isin("t", "f"), flag).otherwise(F.lit("unknown"))
    return details.groupBy(group.alias("superhost")).agg(
        F.count_distinct("id").alias("listings"),
        F.count("review_scores_rating").alias("rated_rows"),
        F.avg("review_scores_rating").alias("avg_rating"))


def room_type_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Listings of each room type per city and their share of the city's typed listings."""
    typed = (_details(spark, root)
             .select("id", norm_city("city").alias("city"), "room_type")
             .where(F.col("city").isNotNull() & F.col("room_type").isNotNull()
                    & F.col("id").isNotNull())
             .distinct())
    mix = typed.groupBy("city", "room_type").agg(F.count(F.lit(1)).alias("listings"))
    totals = typed.groupBy("city").agg(F.count_distinct("id").alias("total"))
    return (mix.join(totals, "city")
            .select("city", "room_type", "listings",
                    (F.col("listings") / F.col("total")).alias("share")))


def price_per_guest(spark: SparkSession, root: str) -> DataFrame:
    """Mean base price per guest of capacity, per room type."""
    details = _details(spark, root)
    per_listing = (listing_base_prices(details)
                   .join(details.where(F.col("id").isNotNull())
                         .groupBy(F.col("id").alias("listing_id"))
                         .agg(F.max("accommodates").alias("accommodates")), "listing_id")
                   .where(F.col("accommodates") > 0))
    types = (details.where(F.col("id").isNotNull() & F.col("room_type").isNotNull())
             .select(F.col("id").alias("listing_id"), "room_type").distinct())
    return (types.join(per_listing, "listing_id").groupBy("room_type")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg(F.col("price") / F.col("accommodates")).alias("avg_price_per_guest")))


def amenity_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Listings offering each amenity and their share of listings with an amenity list."""
    listed = _details(spark, root).where(F.col("id").isNotNull() & F.col("amenities").isNotNull())
    total = listed.select(F.count_distinct("id")).scalar()
    items = (listed.select("id", F.explode(amenity_items("amenities")).alias("amenity"))
             .distinct())
    return (items.groupBy("amenity").agg(F.count(F.lit(1)).alias("listings"))
            .withColumn("share", F.col("listings") / total))


def host_verification_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts per identity verification method."""
    rows = _details(spark, root).where(F.col("host_id").isNotNull())
    methods = (rows.select("host_id", F.explode(verification_items("host_verifications"))
                           .alias("method")).distinct())
    return methods.groupBy("method").agg(F.count(F.lit(1)).alias("hosts"))


def unlicensed_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that declare a licence is required but give no licence number."""
    rows = _details(spark, root)
    missing = F.col("license").isNull() | (F.trim("license") == "")
    return (rows.where(F.col("id").isNotNull() & F.col("host_id").isNotNull()
                       & (norm_flag("requires_license") == "t") & missing)
            .select(F.col("id").alias("listing_id"), "host_id").distinct())


def host_response_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hosts per response-time category and their mean response rate."""
    rate_text = F.trim("host_response_rate")
    rate = F.when(rate_text.rlike(r"^[0-9]+%\z"),
                  F.regexp_extract(rate_text, r"^([0-9]+)", 1).try_cast("bigint"))
    per_host = (_details(spark, root).where(F.col("host_id").isNotNull())
                .groupBy("host_id", F.coalesce("host_response_time", F.lit("NULL"))
                         .alias("response_time"))
                .agg(F.max(rate).alias("rate")))
    return per_host.groupBy("response_time").agg(
        F.count_distinct("host_id").alias("hosts"),
        F.avg("rate").alias("avg_rate"))


def long_stay_share(spark: SparkSession, root: str,
                    min_nights: int = LONG_STAY_NIGHTS) -> DataFrame:
    """Share of listings per city requiring stays of ``min_nights`` or more."""
    details = _details(spark, root)
    flags = (details.where(F.col("id").isNotNull())
             .groupBy(F.col("id").alias("listing_id"))
             .agg(F.max(F.coalesce(F.col("minimum_nights") >= min_nights, F.lit(False)))
                  .alias("long_stay")))
    cities = listing_cities(details).where(F.col("listing_id").isNotNull())
    return (cities.join(flags, "listing_id").groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if("long_stay").alias("long_stay"))
            .withColumn("share", F.col("long_stay") / F.col("listings")))


def _positions(details: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (details.where(F.col("id").isNotNull() & has_position(lat, lon))
            .select("id", lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))
            .distinct())


def geo_grid_density(spark: SparkSession, root: str,
                     cells_per_degree: int = GRID_CELLS_PER_DEGREE) -> DataFrame:
    """Listings per grid cell of 1/cells_per_degree degree, for density maps."""
    pos = _positions(_details(spark, root))
    return (pos.groupBy(grid_cell(F.col("lat"), cells_per_degree).alias("cell_lat"),
                        grid_cell(F.col("lon"), cells_per_degree).alias("cell_lon"))
            .agg(F.count_distinct("id").alias("listings")))


def listings_within_radius(spark: SparkSession, root: str,
                           radius_m: float = NEIGHBOUR_RADIUS_M) -> DataFrame:
    """Pairs of listings within ``radius_m`` metres, with their smallest distance."""
    pairs = pairs_within(_positions(_details(spark, root)), radius_m)
    return (pairs.groupBy(F.col("id_a").alias("listing_a"), F.col("id_b").alias("listing_b"))
            .agg(F.min("distance_m").alias("distance_m")))


def comparable_listings(spark: SparkSession, root: str, k: int = COMPARABLES) -> DataFrame:
    """Each listing's base price beside the median of its ``k`` nearest comparable listings.

    Comparable are priced listings of the same room type and capacity, however far away.
    Listings without a position or without any comparable one are left out.
    """
    details = _details(spark, root)
    kinds = (details.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.max(whole_money("price")).alias("price"), F.max("room_type").alias("room_type"),
                  F.max("accommodates").alias("accommodates")))
    placed = _positions(details).join(kinds, "id").checkpoint()
    near = nearest_points(placed, placed.where(F.col("price").isNotNull()), k,
                          ["room_type", "accommodates"])
    prices = placed.select("id", "price").distinct()
    compared = (near.join(prices.select(F.col("id").alias("id_b"), "price"), "id_b")
                .groupBy(F.col("id_a").alias("id"))
                .agg(F.count(F.lit(1)).cast("int").alias("comparables"),
                     F.median("price").alias("median_price"),
                     F.max("distance_m").alias("farthest_m")))
    return compared.join(prices, "id").select(F.col("id").alias("listing_id"), "price",
                                              "comparables", "median_price", "farthest_m")


def listing_clusters(spark: SparkSession, root: str, radius_m: float = CLUSTER_RADIUS_M,
                     least_near: int = CLUSTER_LEAST_NEAR) -> DataFrame:
    """Dense clusters of listings, the listings on their borders, and isolated ones."""
    found = density_clusters(_positions(_details(spark, root)), radius_m, least_near)
    return found.withColumnRenamed("id", "listing_id")


def same_name_pairs(details: DataFrame, work: str,
                    rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Pairs (a < b) of one host's listings sharing a name, trimmed and lower-cased.

    The self-join on (host, name) goes through the output-sized join, so a host with many
    same-named listings has its pairs produced by several tasks.
    """
    named = (details.where(F.col("id").isNotNull() & F.col("host_id").isNotNull()
                           & F.col("name").isNotNull())
             .select("id", "host_id", F.lower(F.trim("name")).alias("name")).distinct()
             .withColumn("group", F.struct("host_id", "name")))
    a = named.select("group", F.col("id").alias("listing_a"))
    b = named.select("group", F.col("id").alias("listing_b"))
    pairs = skew_join(a, b, "group", work, rows_per_task)
    return (pairs.where(F.col("listing_a") < F.col("listing_b"))
            .select("listing_a", "listing_b", F.col("group.host_id").alias("host_id"),
                    F.col("group.name").alias("name")))


def duplicate_listing_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one host's listings sharing a normalised name."""
    return same_name_pairs(_details(spark, root),
                           job_folder(spark, root, "duplicate_listing_candidates"))


def neighbourhood_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Listings and mean rating and location score per canonical neighbourhood."""
    details = clean_details(_details(spark, root))
    return (details.where(F.col("neighbourhood_cleansed").isNotNull())
            .groupBy(F.col("neighbourhood_cleansed").alias("neighbourhood"))
            .agg(F.count_distinct("id").alias("listings"),
                 F.avg("review_scores_rating").alias("avg_rating"),
                 F.avg("review_scores_location").alias("avg_location")))


def neighbourhood_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood names used by listings but not listed, and listed names no listing uses."""
    listed = (read_extract(spark, root, "neighbourhoods")
              .where(F.col("neighbourhood").isNotNull())
              .select(F.trim("neighbourhood").alias("neighbourhood"), F.lit(True).alias("listed"))
              .distinct())
    used = (_details(spark, root).where(F.col("neighbourhood_cleansed").isNotNull())
            .groupBy(F.trim("neighbourhood_cleansed").alias("neighbourhood"))
            .agg(F.count_distinct("id").alias("listings")))
    both = used.join(listed, "neighbourhood", "full_outer")
    return (both.where(F.col("listed").isNull() | F.col("listings").isNull())
            .select("neighbourhood",
                    F.when(F.col("listed").isNull(), "unlisted").otherwise("unused").alias("status"),
                    F.coalesce("listings", F.lit(0)).alias("listings")))
