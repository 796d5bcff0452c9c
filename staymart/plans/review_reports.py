"""Review reports: volumes, reviewers, notices, vocabulary, count drift and review graphs.

One listing can hold a large share of all reviews. Every report here aggregates with partial
(map-side) aggregation, and exact distinct counts are planned as two-level aggregates keyed
by (group, value), so that listing never concentrates in one task. Joins of reviews to
listing attributes first fold the listing side to one row per listing, so they never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.text import words
from staymart.operators.as_of import latest_before
from staymart.operators.clean import clean_listings, clean_reviews_details
from staymart.operators.components import connected_components
from staymart.operators.nights import NIGHTS_SQL, listing_cities, night_status
from staymart.operators.skew import skew_join
from staymart.sources.extracts import read_extract
from staymart.sources.storage import cut_lineage, job_folder

# Listings ranked by top_reviewed_listings.
TOP_LISTINGS = 100
# Listings recommended for each listing by guests_also_stayed.
RECOMMENDED = 10
# Words reported by review_word_counts.
TOP_WORDS = 100
# Distinct listings from which one reviewer's repeated comment counts as spam.
SPAM_LISTINGS = 3
# Relative standard deviation of the distinct-reviewer sketch.
REVIEWER_SKETCH_RSD = 0.01

# Automated notice left when a host cancels; the number is the notice period in days.
CANCELLATION_NOTICE = r"^Automated notice: the host cancelled this booking ([0-9]+) days before check-in\.\z"

REVIEW_VOLUME_BY_MONTH_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS reviews, count(DISTINCT listing_id) AS listings
FROM reviews WHERE date IS NOT NULL GROUP BY 1, 2
"""

TOP_REVIEWED_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, listing_id) AS INTEGER) AS rank,
       listing_id, reviews, last_review
FROM (SELECT listing_id, count(DISTINCT id) AS reviews, max(date) AS last_review
      FROM reviews_details WHERE listing_id IS NOT NULL GROUP BY listing_id)
ORDER BY reviews DESC, listing_id LIMIT {TOP_LISTINGS}
"""

REVIEWER_ACTIVITY_SQL = """
SELECT reviewer_id, count(DISTINCT id) AS reviews, count(DISTINCT listing_id) AS listings,
       min(date) AS first_date, max(date) AS last_date
FROM reviews_details WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""

REPEAT_GUESTS_SQL = """
SELECT reviewer_id, listing_id, count(DISTINCT id) AS reviews,
       min(date) AS first_date, max(date) AS last_date
FROM reviews_details WHERE reviewer_id IS NOT NULL AND listing_id IS NOT NULL
GROUP BY reviewer_id, listing_id HAVING count(DISTINCT id) >= 2
"""

CANCELLATION_NOTICES_SQL = f"""
WITH m AS (
  SELECT listing_id, id,
         min(TRY_CAST(regexp_extract(trim(comments), '{CANCELLATION_NOTICE}', 1) AS BIGINT)) AS days
  FROM reviews_details
  WHERE listing_id IS NOT NULL AND regexp_full_match(trim(comments), '{CANCELLATION_NOTICE}')
  GROUP BY listing_id, id)
SELECT listing_id, count(*) AS notices, avg(days) AS avg_days FROM m GROUP BY listing_id
"""

REVIEW_SPAM_REVIEWERS_SQL = f"""
SELECT reviewer_id, trim(comments) AS comment, count(DISTINCT listing_id) AS listings
FROM reviews_details
WHERE listing_id IS NOT NULL AND comments IS NOT NULL AND trim(comments) <> ''
GROUP BY 1, 2 HAVING count(DISTINCT listing_id) >= {SPAM_LISTINGS}
"""

REVIEW_COUNT_DRIFT_SQL = """
WITH l AS (SELECT id, max(number_of_reviews) AS published FROM listings
           WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT listing_id, count(DISTINCT id) AS present FROM reviews_details
      WHERE listing_id IS NOT NULL GROUP BY listing_id)
SELECT l.id AS listing_id, l.published, coalesce(r.present, 0) AS present,
       coalesce(r.present, 0) - l.published AS drift
FROM l LEFT JOIN r ON l.id = r.listing_id
"""

REVIEW_DATE_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT id, listing_id, date FROM reviews_details
           WHERE listing_id IS NOT NULL AND date IS NOT NULL),
d AS (SELECT id, max(host_since) AS host_since, min(last_scraped) AS last_scraped
      FROM listings_details WHERE id IS NOT NULL GROUP BY id)
SELECT r.id, r.listing_id, r.date, 'before_host_since' AS reason
FROM r JOIN d ON r.listing_id = d.id WHERE r.date < d.host_since
UNION ALL
SELECT r.id, r.listing_id, r.date, 'after_scrape' AS reason
FROM r JOIN d ON r.listing_id = d.id WHERE r.date > d.last_scraped
"""

REVIEW_KEY_MISMATCH_REPORT_SQL = """
WITH l AS (SELECT DISTINCT id FROM listings WHERE id IS NOT NULL),
r AS (SELECT DISTINCT * FROM reviews_details),
f AS (SELECT l.id,
             EXISTS (SELECT 1 FROM r WHERE r.id = l.id) AS by_id,
             EXISTS (SELECT 1 FROM r WHERE r.listing_id = l.id) AS by_listing
      FROM l)
SELECT count(*) AS listings,
       count(*) FILTER (WHERE by_id) AS matched_by_id,
       count(*) FILTER (WHERE by_listing) AS matched_by_listing,
       count(*) FILTER (WHERE by_id AND by_listing) AS matched_both,
       (SELECT count(*) FROM r WHERE id = listing_id) AS reviews_own_listing
FROM f
"""

APPROX_DISTINCT_REVIEWERS_EXACT_SQL = """
WITH c AS (SELECT DISTINCT id AS listing_id, lower(trim(city)) AS city FROM listings_details
           WHERE city IS NOT NULL)
SELECT c.city, CAST(count(DISTINCT r.reviewer_id) AS DOUBLE) AS reviewers
FROM reviews_details r JOIN c ON r.listing_id = c.listing_id
WHERE r.reviewer_id IS NOT NULL GROUP BY c.city
"""


PRICE_AT_REVIEW_SQL = f"""
WITH reviews AS (SELECT DISTINCT id AS review_id, listing_id, date AS review_date
                 FROM reviews_details
                 WHERE id IS NOT NULL AND listing_id IS NOT NULL AND date IS NOT NULL),
booked AS (SELECT listing_id, date AS night, price FROM ({NIGHTS_SQL}) WHERE status = 'booked')
SELECT review_id, r.listing_id, review_date, night, price,
       CAST(review_date - night AS INTEGER) AS days_since
FROM reviews r ASOF LEFT JOIN booked b ON r.listing_id = b.listing_id AND r.review_date > b.night
"""

GUEST_COHORTS_SQL = """
WITH years AS (SELECT DISTINCT reviewer_id, CAST(year(date) AS INTEGER) AS year
               FROM reviews_details WHERE date IS NOT NULL AND reviewer_id IS NOT NULL),
guests AS (SELECT reviewer_id, min(year) AS cohort FROM years GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_guests FROM guests GROUP BY 1),
later AS (SELECT cohort, cohort_guests,
                 CAST(unnest(range((SELECT max(year) FROM years) - cohort + 1)) AS INTEGER)
                 AS years_later FROM sizes),
active AS (SELECT cohort, year - cohort AS years_later, count(*) AS guests
           FROM years JOIN guests USING (reviewer_id) GROUP BY 1, 2)
SELECT cohort, years_later, cohort_guests, coalesce(guests, 0) AS active_guests,
       coalesce(guests, 0) / cohort_guests AS retention
FROM later LEFT JOIN active USING (cohort, years_later)
"""


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "reviews_details")


def review_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews posted and listings reviewed per month, from the review-date extract."""
    reviews = read_extract(spark, root, "reviews").where(F.col("date").isNotNull())
    return reviews.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings"))


def top_reviewed_listings(spark: SparkSession, root: str, k: int = TOP_LISTINGS) -> DataFrame:
    """The ``k`` listings with the most distinct reviews, ranked; ties by listing id."""
    per_listing = (_reviews(spark, root).where(F.col("listing_id").isNotNull())
                   .groupBy("listing_id")
                   .agg(F.count_distinct("id").alias("reviews"),
                        F.max("date").alias("last_review")))
    order = [F.col("reviews").desc(), F.col("listing_id").asc()]
    top = per_listing.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "listing_id", "reviews", "last_review")


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: distinct reviews and listings, first and last review date."""
    return (_reviews(spark, root).where(F.col("reviewer_id").isNotNull())
            .groupBy("reviewer_id")
            .agg(F.count_distinct("id").alias("reviews"),
                 F.count_distinct("listing_id").alias("listings"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def repeat_guests(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers who reviewed one listing at least twice, with their first and last date."""
    return (_reviews(spark, root)
            .where(F.col("reviewer_id").isNotNull() & F.col("listing_id").isNotNull())
            .groupBy("reviewer_id", "listing_id")
            .agg(F.count_distinct("id").alias("reviews"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .where(F.col("reviews") >= 2))


def cancellation_notices(spark: SparkSession, root: str) -> DataFrame:
    """Automated host-cancellation notices per listing and their mean notice period."""
    text = F.trim("comments")
    notices = (_reviews(spark, root)
               .where(F.col("listing_id").isNotNull() & text.rlike(CANCELLATION_NOTICE))
               .groupBy("listing_id", "id")
               .agg(F.min(F.regexp_extract(text, CANCELLATION_NOTICE, 1).try_cast("bigint"))
                    .alias("days")))
    return notices.groupBy("listing_id").agg(F.count(F.lit(1)).alias("notices"),
                                             F.avg("days").alias("avg_days"))


def review_word_counts(spark: SparkSession, root: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words in distinct review comments, ranked."""
    texts = clean_reviews_details(_reviews(spark, root)).where(F.col("comments").isNotNull())
    counts = (texts.select(F.explode(words("comments")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "occurrences")


def review_spam_reviewers(spark: SparkSession, root: str,
                          min_listings: int = SPAM_LISTINGS) -> DataFrame:
    """Reviewers who posted one comment text on at least ``min_listings`` listings."""
    comment = F.trim("comments")
    return (_reviews(spark, root)
            .where(F.col("listing_id").isNotNull() & F.col("comments").isNotNull()
                   & (comment != ""))
            .groupBy("reviewer_id", comment.alias("comment"))
            .agg(F.count_distinct("listing_id").alias("listings"))
            .where(F.col("listings") >= min_listings))


def review_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Published review count per listing against distinct reviews present."""
    published = (read_extract(spark, root, "listings").where(F.col("id").isNotNull())
                 .groupBy(F.col("id").alias("listing_id"))
                 .agg(F.max("number_of_reviews").alias("published")))
    present = (_reviews(spark, root).where(F.col("listing_id").isNotNull())
               .groupBy("listing_id").agg(F.count_distinct("id").alias("present")))
    return (published.join(present, "listing_id", "left")
            .select("listing_id", "published",
                    F.coalesce("present", F.lit(0)).alias("present"))
            .withColumn("drift", F.col("present") - F.col("published")))


def review_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Reviews dated before the host joined or after the listing was scraped.

    A review is before the host joined for some details row exactly when it is before the
    latest ``host_since``, and after a scrape exactly when it is after the earliest
    ``last_scraped``; the details side is folded to those two dates per listing first.
    """
    reviews = (_reviews(spark, root)
               .where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
               .select("id", "listing_id", "date").distinct())
    bounds = (read_extract(spark, root, "listings_details").where(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("listing_id"))
              .agg(F.max("host_since").alias("host_since"),
                   F.min("last_scraped").alias("last_scraped")))
    reasons = F.array(
        F.when(F.col("date") < F.col("host_since"), F.lit("before_host_since")),
        F.when(F.col("date") > F.col("last_scraped"), F.lit("after_scrape")))
    return (reviews.join(bounds, "listing_id")
            .select("id", "listing_id", "date", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()))


def review_key_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """How matching listing ids to review ids differs from matching the review's listing."""
    ids = (clean_listings(read_extract(spark, root, "listings"))
           .where(F.col("id").isNotNull()).select("id").distinct())
    reviews = clean_reviews_details(_reviews(spark, root))
    by_id = reviews.select("id").where(F.col("id").isNotNull()).distinct() \
        .withColumn("by_id", F.lit(True))
    by_listing = (reviews.select(F.col("listing_id").alias("id"))
                  .where(F.col("id").isNotNull()).distinct()
                  .withColumn("by_listing", F.lit(True)))
    own = reviews.where(F.col("id") == F.col("listing_id")).select(F.count(F.lit(1))).scalar()
    flagged = ids.join(by_id, "id", "left").join(by_listing, "id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("by_id").alias("matched_by_id"),
        F.count("by_listing").alias("matched_by_listing"),
        F.count_if(F.col("by_id") & F.col("by_listing")).alias("matched_both"),
    ).withColumn("reviews_own_listing", own)


def reviewer_listing_components(spark: SparkSession, root: str) -> DataFrame:
    """Listings grouped into communities connected through shared reviewers.

    Each listing gets the smallest listing id of its component and the component's size.
    """
    labels = connected_components(_reviews(spark, root), "listing_id", "reviewer_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("listing_id", "component", "size")


def approx_distinct_reviewers_by_city(spark: SparkSession, root: str,
                                      rsd: float = REVIEWER_SKETCH_RSD) -> DataFrame:
    """Estimated distinct reviewers per city (HyperLogLog++, relative error ``rsd``)."""
    pairs = (_reviews(spark, root)
             .where(F.col("listing_id").isNotNull() & F.col("reviewer_id").isNotNull())
             .select("listing_id", "reviewer_id").distinct())
    cities = listing_cities(read_extract(spark, root, "listings_details"))
    return (pairs.join(cities, "listing_id").groupBy("city")
            .agg(F.approx_count_distinct("reviewer_id", rsd).cast("double").alias("reviewers")))


# Components by reachability over listing-reviewer-listing steps; states every reachable pair,
# so it suits small test inputs only.
REVIEWER_LISTING_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT listing_id, reviewer_id FROM reviews_details
                     WHERE listing_id IS NOT NULL AND reviewer_id IS NOT NULL),
hop AS (SELECT DISTINCT a.listing_id AS src, b.listing_id AS dst
        FROM e a JOIN e b ON a.reviewer_id = b.reviewer_id),
reach(src, dst) AS (
  SELECT DISTINCT listing_id, listing_id FROM e
  UNION
  SELECT reach.src, hop.dst FROM reach JOIN hop ON reach.dst = hop.src),
comp AS (SELECT src AS listing_id, min(dst) AS component FROM reach GROUP BY src)
SELECT listing_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


GUESTS_ALSO_STAYED_SQL = f"""
WITH stays AS (SELECT DISTINCT listing_id, reviewer_id FROM reviews_details
               WHERE listing_id IS NOT NULL AND reviewer_id IS NOT NULL),
sizes AS (SELECT listing_id, count(*) AS guests FROM stays GROUP BY 1),
shared AS (SELECT a.listing_id, b.listing_id AS recommended_id, count(*) AS shared_guests
           FROM stays a JOIN stays b USING (reviewer_id)
           WHERE a.listing_id <> b.listing_id GROUP BY 1, 2),
scored AS (SELECT s.*, CAST(shared_guests AS DOUBLE) / (x.guests + y.guests - shared_guests)
                       AS similarity
           FROM shared s JOIN sizes x ON x.listing_id = s.listing_id
           JOIN sizes y ON y.listing_id = s.recommended_id)
SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id
           ORDER BY similarity DESC, recommended_id) AS INTEGER) AS rank,
       recommended_id, shared_guests, similarity
FROM scored QUALIFY rank <= {RECOMMENDED}
"""


def guests_also_stayed(spark: SparkSession, root: str) -> DataFrame:
    """For every listing the ten others whose guests overlap most with its own.

    Listings meet through the guests they share. That join is sized by its output and splits
    the guests with the most stays, and its pairs are counted before they are shuffled.
    Guests of a single listing link nothing, but count in its size.
    """
    work = job_folder(spark, root, "guests_also_stayed")
    stays = cut_lineage(
        spark, read_extract(spark, root, "reviews_details").select("reviewer_id", "listing_id")
        .dropna().distinct(), f"{work}/stays")
    sizes = cut_lineage(spark, stays.groupBy("listing_id").agg(F.count(F.lit(1)).alias("guests")),
                        f"{work}/sizes")
    # Sizes join the stays, since the pairs of listings can be many more.
    sized = cut_lineage(spark, stays.join(sizes, "listing_id"), f"{work}/sized_stays")
    first, second = (sized.select("reviewer_id", F.col("listing_id").alias(name),
                                  F.col("guests").alias(f"{name}_guests")) for name in ("a", "b"))
    pairs = skew_join(first, second, "reviewer_id", work, left_stored=True, right_stored=True)
    shared = (pairs.where(F.col("a") < F.col("b"))
              .groupBy("a", "b", (F.col("a_guests") + F.col("b_guests")).alias("guests"))
              .agg(F.count(F.lit(1)).alias("shared_guests")))
    scored = shared.withColumn(
        "similarity", F.col("shared_guests") / (F.col("guests") - F.col("shared_guests")))
    both_ways = scored.select(
        F.explode(F.array(F.struct(F.col("a").alias("listing_id"), F.col("b").alias("recommended_id")),
                          F.struct(F.col("b").alias("listing_id"), F.col("a").alias("recommended_id"))))
        .alias("pair"), "shared_guests", "similarity")
    best = Window.partitionBy("listing_id").orderBy(F.desc("similarity"), "recommended_id")
    return (both_ways.select("pair.*", "shared_guests", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RECOMMENDED)
            .select("listing_id", "rank", "recommended_id", "shared_guests", "similarity"))


def price_at_review(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its listing's latest booked night before it, and that night's price.

    Calendar nights that are free or of unknown status are passed over. Night, price and days are
    NULL for listings without a booked night before the review.
    """
    reviews = (read_extract(spark, root, "reviews_details")
               .select(F.col("id").alias("review_id"), "listing_id", "date").dropna().distinct())
    booked = (night_status(read_extract(spark, root, "calendar"))
              .where(F.col("status") == "booked").select("listing_id", "date", "price"))
    matched = latest_before(reviews, booked, "listing_id", "date", "stay")
    return matched.select("review_id", "listing_id", F.col("date").alias("review_date"),
                          F.col("stay.date").alias("night"), F.col("stay.price").alias("price"),
                          F.date_diff("date", "stay.date").alias("days_since"))


def guest_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many guests of each first-review year were active again in each later year."""
    years = (read_extract(spark, root, "reviews_details")
             .select("reviewer_id", F.year("date").alias("year")).dropna().distinct())
    guests = years.groupBy("reviewer_id").agg(F.min("year").alias("cohort"),
                                              F.collect_set("year").alias("years"))
    # A guest has a handful of years, so few rows per cohort and year leave each task.
    active = (guests.select("cohort", F.explode("years").alias("year"))
              .groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active_guests"))
              .checkpoint())
    last = active.agg(F.max("year")).scalar()
    sizes = active.where(F.col("year") == F.col("cohort")).select(
        "cohort", F.col("active_guests").alias("cohort_guests"))
    grid = sizes.select("*", F.explode(F.sequence("cohort", last)).alias("year"))
    found = F.coalesce("active_guests", F.lit(0).cast("long"))
    return (grid.join(active, ["cohort", "year"], "left")
            .select("cohort", (F.col("year") - F.col("cohort")).alias("years_later"),
                    "cohort_guests", found.alias("active_guests"),
                    (found / F.col("cohort_guests")).alias("retention")))
