"""Nightly price suggestion learned from room, location, host and review attributes.

Each listing is one example: its attributes folded from the details extract (largest numeric
value, smallest text value, city trimmed and lower-cased) and, as label, the mean of its
priced calendar nights. A Spark ML pipeline imputes missing numbers, one-hot encodes room
type, property type and city, and fits a random forest (trees grow in parallel, in one
pass over the data per tree level). Listings are split by a hash
of their id, so the split is the same on every run and every cluster; a fifth is held out to
measure accuracy. Every listing is scored, including those without calendar prices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.text import norm_city, norm_flag
from staymart.operators.nights import priced_nights
from staymart.sources.extracts import read_extract

CATEGORIES = ("room_type", "property_type", "city")
NUMBERS = ("accommodates", "bedrooms", "beds", "bathrooms", "review_scores_rating",
           "number_of_reviews", "minimum_nights", "latitude", "longitude", "superhost")
# Category shown for a missing or blank attribute value.
NO_CATEGORY = "(none)"
# One listing in this many is held out from training.
HOLDOUT_EVERY = 5


def listing_features(details: DataFrame) -> DataFrame:
    """One row per listing id with its model attributes."""
    return (details.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("listing_id"))
            .agg(*[F.min(c).alias(c) for c in ("room_type", "property_type")],
                 F.min(norm_city("city")).alias("city"),
                 *[F.max(F.col(c).cast("double")).alias(c) for c in NUMBERS
                   if c != "superhost"],
                 F.max((norm_flag("host_is_superhost") == "t").cast("double")).alias("superhost")))


def listing_labels(calendar: DataFrame) -> DataFrame:
    """Mean priced-night price per listing: listing_id, observed_price."""
    return (priced_nights(calendar).groupBy("listing_id")
            .agg(F.avg("price").alias("observed_price")))


def price_pipeline() -> Pipeline:
    """Imputation, encoding and a random forest over the listing attributes."""
    imputed = [f"{c}_filled" for c in NUMBERS]
    stages = [Imputer(inputCols=list(NUMBERS), outputCols=imputed, strategy="median")]
    stages += [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep")
               for c in CATEGORIES]
    stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORIES],
                                outputCols=[f"{c}_onehot" for c in CATEGORIES],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + [f"{c}_onehot" for c in CATEGORIES],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(RandomForestRegressor(featuresCol="features", labelCol="observed_price",
                                        predictionCol="suggested_price", numTrees=60,
                                        maxDepth=8, seed=7))
    return Pipeline(stages=stages)


def suggest_prices(details: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fit on labelled training listings and score every listing.

    Columns: listing_id, observed_price, suggested_price, split (train, holdout, unlabelled).
    """
    examples = listing_features(details).join(listing_labels(calendar), "listing_id", "left")
    holdout = F.pmod(F.xxhash64("listing_id"), F.lit(HOLDOUT_EVERY)) == 0
    split = (F.when(F.col("observed_price").isNull(), "unlabelled")
             .when(holdout, "holdout").otherwise("train"))
    examples = examples.withColumn("split", split)
    for c in CATEGORIES:
        blank = F.col(c).isNull() | (F.trim(F.col(c)) == "")
        examples = examples.withColumn(c, F.when(blank, F.lit(NO_CATEGORY)).otherwise(F.col(c)))
    model = price_pipeline().fit(examples.where(F.col("split") == "train"))
    return model.transform(examples).select("listing_id", "observed_price", "suggested_price",
                                            "split")


def nightly_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the price model on the extracts under ``root`` and score every listing."""
    return suggest_prices(read_extract(spark, root, "listings_details"),
                          read_extract(spark, root, "calendar"))
