"""Full-text search over review comments, by an inverted index and BM25 relevance.

The index is two tables. ``postings`` has one row per word and review, sorted by word, so that
a search reads only the parts of files that hold its words. ``size`` has the number of reviews,
their mean length and the number of postings. Comments are read once, to build them; a third
table, ``reviews``, keeps the counted words of each review in between.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions.text import words
from staymart.sources.storage import cut_lineage, job_folder, read_table, write_table

PHRASES = ("quiet bright location", "walk to the station", "late arrival keys",
           "smooth communication")
RESULTS = 10
# BM25: how soon repetitions of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Rows of postings that one task sorts or adds up, so that its memory doesn't grow with the reviews.
POSTINGS_PER_TASK = 2_000_000

REVIEW_SEARCH_SQL = rf"""
WITH texts AS (SELECT id, max(comments) AS comments FROM reviews_details
               WHERE comments IS NOT NULL GROUP BY id),
tokens AS (SELECT id, [lower(w) FOR w IN regexp_extract_all(comments, '\p{{L}}+')] AS words
           FROM texts),
reviews AS (SELECT id, words, len(words) AS length FROM tokens WHERE len(words) > 0),
size AS (SELECT count(*) AS reviews, avg(length) AS mean_length FROM reviews),
postings AS (SELECT word, id, length, count(*) AS times
             FROM (SELECT id, length, unnest(words) AS word FROM reviews) GROUP BY ALL),
phrases AS (SELECT DISTINCT phrase, lower(unnest(regexp_extract_all(phrase, '\p{{L}}+'))) AS word
            FROM (SELECT unnest([{", ".join(f"'{p}'" for p in PHRASES)}]) AS phrase)),
weights AS (SELECT word, ln(1 + (any_value(reviews) - count(*) + 0.5) / (count(*) + 0.5)) AS weight
            FROM postings, size GROUP BY word),
scored AS (SELECT phrase, id, round(sum(weight * 2.2 * times
                  / (times + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
           FROM phrases JOIN postings USING (word) JOIN weights USING (word), size
           GROUP BY phrase, id),
ranked AS (SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id) AS rank,
                  id, score FROM scored)
SELECT phrase, CAST(rank AS INTEGER) AS rank, id AS review_id, score FROM ranked WHERE rank <= 10
"""


def _tasks(spark: SparkSession, postings: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(postings / POSTINGS_PER_TASK))


def _starts(ordered: Column) -> Column:
    """Where each distinct word begins in a sorted array."""
    return F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                    lambda at: (at == 0) | (F.get(ordered, at) != F.get(ordered, at - 1)))


def _counted(ordered: Column, starts: Column) -> Column:
    """The distinct words of a sorted array, each with the times it occurs."""
    return F.transform(starts, lambda start, place: F.struct(
        F.get(ordered, start).alias("word"),
        (F.coalesce(F.get(starts, place + 1), F.size(ordered)) - start).cast("long")
        .alias("times")))


def build_index(reviews: DataFrame, folder: str) -> None:
    """Index the comments of ``reviews`` under ``folder``, replacing an earlier index.

    Reviews are told apart by ``id``; of several comments the largest text counts. Reviews
    without a word are not indexed.
    """
    spark = reviews.sparkSession
    # Words are counted within their review, so no task holds the words of many reviews.
    texts = (reviews.where(F.col("comments").isNotNull()).groupBy("id")
             .agg(F.max("comments").alias("comments"))
             .select("id", F.sort_array(words("comments")).alias("words"))
             .withColumn("length", F.size("words")).where(F.col("length") > 0)
             .withColumn("starts", _starts(F.col("words")))
             .select("id", "length", _counted(F.col("words"), F.col("starts")).alias("counted")))
    stored = cut_lineage(spark, texts, f"{folder}/reviews")
    size = cut_lineage(spark, stored.agg(F.count(F.lit(1)).alias("reviews"),
                                         F.avg("length").alias("mean_length"),
                                         F.sum(F.size("counted")).alias("postings")),
                       f"{folder}/size")
    parts = _tasks(spark, size.first()["postings"] or 0)
    postings = stored.select("id", "length", F.inline("counted")).select("word", "id", "length",
                                                                         "times")
    # A frequent word spans several files, since ids divide it further.
    write_table(postings.repartitionByRange(parts, "word", "id")
                .sortWithinPartitions("word", "id"), f"{folder}/postings")


def search(spark: SparkSession, folder: str, phrases: Sequence[str],
           results: int = RESULTS) -> DataFrame:
    """The most relevant reviews for each phrase: ``phrase, rank, review_id, score``.

    A review matches if it holds any word of the phrase, in any case; a repeated word of a
    phrase counts once. Equal scores are ranked by id.
    """
    asked = (spark.createDataFrame([(p,) for p in phrases], "phrase string")
             .select("phrase", F.explode(F.array_distinct(words("phrase"))).alias("word"))
             .distinct())
    # The words of a request are few, and as a list they reach the scan as a filter.
    sought = [row["word"] for row in asked.select("word").distinct().collect()]
    postings = read_table(spark, f"{folder}/postings").where(F.col("word").isin(sought))
    size = read_table(spark, f"{folder}/size")
    reviews, mean = (size.select(name).scalar() for name in ("reviews", "mean_length"))
    # One row per word of a request.
    rows = (asked.join(postings.groupBy("word").agg(F.count(F.lit(1)).alias("with_word")), "word")
            .select("phrase", "word", "with_word").collect())
    held = spark.createDataFrame(rows, "phrase string, word string, with_word long")
    count = F.col("with_word")
    weights = held.select("phrase", "word",
                          F.log(1 + (reviews - count + 0.5) / (count + 0.5)).alias("weight"))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    relevance = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    parts = _tasks(spark, sum(row["with_word"] for row in rows))
    scores = (postings.join(F.broadcast(weights), "word")
              .select("phrase", F.col("id").alias("review_id"), relevance.alias("relevance"))
              .repartition(parts, "review_id").groupBy("phrase", "review_id")
              .agg(F.round(F.sum("relevance"), 6).alias("score")))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "review_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results)
            .select("phrase", "rank", "review_id", "score"))


def review_search(spark: SparkSession, root: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index all review comments and return the ten most relevant reviews for each phrase.

    The index stays under the job's folder; :func:`search` answers further phrases from it.
    """
    folder = job_folder(spark, root, "review_search")
    build_index(spark.read.parquet(f"{root}/reviews_details.parquet").select("id", "comments"),
                folder)
    return search(spark, folder, phrases)
