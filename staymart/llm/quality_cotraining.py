"""A quality score for documents, co-trained on two views of them.

One classifier sees only the text, its words and its style; the other only what is known about the
document: source, language and length. Both start from the same labelled documents. In each round either picks
the unlabelled documents that it is most sure of and hands them to the other as if labelled,
so that each learns from what only the other can see. At the end both are calibrated on
labelled documents that neither was trained on, and combined by how much each tells there.

The classifiers are logistic. Spark fits them on all labelled documents and on all that were
picked, and their coefficients score all documents as plain column expressions.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.tables import free_name, read
from staymart.llm.text import ascii_lower, let, split_words

SEED = 3
ROUNDS = 4
# Share of the unlabelled documents that each view labels per round, and the least certainty.
HANDED_SHARE = 0.05
LEAST_CERTAINTY = 0.95
HELD_OUT = 0.25
RIDGE = 1.0
# Every fit holds all views in memory, so buckets are as few as those of sources.
WORD_BUCKETS = 32
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8
KEPT_FROM = 0.5
ROWS_PER_TASK = 50_000
VIEWS = ("text_view", "metadata_view")


def style(text: Column) -> Column:
    """Numbers that describe a text's style: shares of symbols, capitals and repetition."""
    whole = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(whole), F.lit(1)).cast("double")
    n_lines = F.split(whole, "\n")
    letters = F.greatest(F.regexp_count(whole, F.lit(r"\p{L}")), F.lit(1)).cast("double")
    words = let(split_words(text), lambda w: F.array(
        F.log1p(F.size(w).cast("double")),
        F.size(F.array_distinct(w)) / F.greatest(F.size(w), F.lit(1)).cast("double"),
        chars / F.greatest(F.size(w), F.lit(1))))
    return F.concat(words, F.array(
        F.sqrt(F.regexp_count(whole, F.lit(r"[#*$%&|<>{}\\^~_=]")) / chars),
        F.sqrt(F.regexp_count(whole, F.lit(r"[!?]")) / chars),
        F.regexp_count(whole, F.lit(r"\p{Lu}")) / letters,
        F.regexp_count(whole, F.lit(r"\p{N}")) / chars,
        letters / chars,
        F.size(F.array_distinct(n_lines)) / F.size(n_lines).cast("double")))


def with_text_view(docs: DataFrame, text: str = "text", name: str = "text_view") -> DataFrame:
    """Add what a text says and how: the shares of its words by hashed bucket, and its style.

    Words count without regard to the case of A to Z. A NULL or empty text has no words. A
    column called ``name`` is replaced.
    """
    words, counts, shares = (free_name(docs, n) for n in ("words", "counts", "shares"))
    listed = docs.withColumn(words, split_words(ascii_lower(F.col(text))))
    counted = HashingTF(numFeatures=WORD_BUCKETS, inputCol=words, outputCol=counts).transform(listed)
    shared = Normalizer(p=1.0, inputCol=counts, outputCol=shares).transform(counted)
    said = F.transform(vector_to_array(shares), F.sqrt)
    return (shared.withColumn(name, F.concat(said, style(F.col(text))).cast("array<float>"))
            .drop(words, counts, shares))


def metadata_view(source: Column, language: Column, length: Column) -> Column:
    """Source and language as indicators of hashed buckets, and the logarithm of the length."""
    def indicators(value: Column, buckets: int) -> Column:
        bucket = F.pmod(F.xxhash64(value), F.lit(buckets))
        return F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)),
                           lambda b: (b == bucket).cast("double"))

    size = F.log1p(F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("double"))
    return F.concat(indicators(source, SOURCE_BUCKETS), indicators(language, LANGUAGE_BUCKETS),
                    F.array(size, size * size / 10))


class Logistic:
    """Ridge logistic regression on standardised inputs, fitted on all rows with a label."""

    def __init__(self, rows: DataFrame, inputs: Column, label: Column):
        known = rows.select(array_to_vector(inputs).alias("features"), label.alias("label")).where(
            F.col("label").isNotNull())
        n = known.count()
        # Every step of the fit is a job over all rows, so tiny partitions are put together.
        tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n // ROWS_PER_TASK)
        model = LogisticRegression(family="binomial", maxIter=30, regParam=RIDGE / n).fit(
            known.coalesce(tasks))
        self.start, self.slopes = float(model.intercept), model.coefficients.toArray().tolist()

    def logit(self, inputs: Column) -> Column:
        """The logit as a column expression over an array of inputs."""
        return F.aggregate(F.zip_with(inputs, F.array(*map(F.lit, self.slopes)),
                                      lambda x, b: x * b), F.lit(self.start), lambda a, x: a + x)

    def column(self, inputs: Column) -> Column:
        """The same, kept within 30 of 0."""
        return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), self.logit(inputs)))


def co_train(rows: DataFrame) -> list[Logistic]:
    """One classifier per view, after ``ROUNDS`` exchanges of confident labels.

    ``rows`` has both views, ``label`` (NULL if unlabelled) and ``held``, which keeps a labelled
    row out. Each round looks at all unlabelled rows.
    """
    unlabelled = F.col("label").isNull()
    given = [F.when(~F.col("held"), F.col("label"))] * 2
    models = [Logistic(rows, F.col(view), given[0]) for view in VIEWS]
    least = math.log(LEAST_CERTAINTY / (1 - LEAST_CERTAINTY))
    for _ in range(ROUNDS):
        logits = [model.logit(F.col(view)) for model, view in zip(models, VIEWS)]
        # What a view is as sure of as of its surest share, among rows the other has no label for.
        bars = rows.where(unlabelled).agg(*[F.percentile_approx(
            F.when(pupil.isNull(), F.abs(logit)).otherwise(F.lit(-1.0)),
            1 - HANDED_SHARE, 10_000) for logit, pupil in zip(logits, reversed(given))]).first()
        if bars[0] is None:
            break
        picks = [F.when(unlabelled & (F.abs(logit) >= max(bar, least)), (logit > 0).cast("double"))
                 for logit, bar in zip(logits, bars)]
        given = [F.coalesce(own, pick) for own, pick in zip(given, reversed(picks))]
        models = [Logistic(rows, F.col(view), label) for view, label in zip(VIEWS, given)]
    return models


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Add to ``docs`` the probability of label 1 by text, by metadata, and by both.

    ``docs`` has ``doc_id`` and the arrays ``text_view`` and ``metadata_view``; the result has
    ``text_logit``, ``metadata_logit`` and ``quality``. With labels of one kind only, or
    none, nothing can be learned, and every document gets the probability 1.
    """
    known = labels.where(F.col(label).isNotNull()).select(
        "doc_id", (F.col(label) == 1).cast("double").alias("label"))
    chance = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1000)) / 1000
    rows = (docs.join(known, "doc_id", "left")
            .select("label", (chance < HELD_OUT).alias("held"), *VIEWS).checkpoint())
    kinds = {(r["held"], r["label"]) for r in
             rows.where("label is not null").select("held", "label").distinct().collect()}
    if len({kind for _, kind in kinds}) < 2:
        return docs.withColumns({"text_logit": F.lit(0.0), "metadata_logit": F.lit(0.0),
                                 "quality": F.lit(1.0)})
    judged = F.col("held")
    if len(kinds) < 4:
        rows, judged = rows.withColumn("held", F.lit(False)), F.lit(True)
    models = co_train(rows)
    logits = [model.column(F.col(view)) for model, view in zip(models, VIEWS)]
    combined = Logistic(rows.where(judged), F.array(*logits), F.col("label"))
    by_view = docs.withColumns(dict(zip(("text_logit", "metadata_logit"), logits)))
    both = combined.column(F.array("text_logit", "metadata_logit"))
    return by_view.withColumn("quality", 1 / (1 + F.exp(-both)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = (with_text_view(read(spark, root, "documents"))
            .select("doc_id", "text_view",
                    metadata_view(F.col("source"), F.col("lang"), F.col("n_chars"))
                    .alias("metadata_view")).checkpoint())
    scored = score_quality(docs, read(spark, root, "labels"))
    return scored.select("doc_id", "quality", "text_logit", "metadata_logit",
                         (F.col("quality") >= KEPT_FROM).alias("kept"))
