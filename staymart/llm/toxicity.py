"""Toxic passages in documents, and a calibrated score for each document.

Words are weighed by how much more often they occur in toxic than in other labelled documents
(log-odds under a Dirichlet prior, drawn to 0 the less sure they are). Only words that no
labelled document has are weighed by the known words that begin like them. A passage is a stretch of words whose weights, less a small toll
per word, add up to more than those of any stretch that it could be extended or cut to. One
pass over the text finds all of them.

Even harmless texts have a best passage, and long ones a better one, as extreme values do. A
document's evidence is how far its passages stand above what harmless documents of its length
show, which a logistic curve turns into a probability.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.tables import read

# Bound of what the model is fitted on.
MAX_TRAINING_DOCUMENTS = 20_000
SEED = 11
# Letters that an unseen word must share with known ones, and how many words of weight 0 are
# added to those, so that a single known word lends little.
LEAST_BEGINNING = 3
ADDED_WORDS = 3
# Weight of the prior, as a share of the harmless documents, and toll per word.
PRIOR_SHARE = 0.05
TOLL = 0.5
CACHED_WORDS = 200_000
THRESHOLD = 0.3
# Excess that one in twenty harmless texts would reach.
SIGNIFICANT = -math.log(0.05)
WORD = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<first_word:int,last_word:int,weight:double>>"
FOUND = f"n_words int, best double, passages {PASSAGES}"


class Weights(dict):
    """Weight of each word, worked out when it is first met; holds a bounded number of words.

    ``words`` are the known ones in order, so that those with the same beginning are neighbours.
    """

    def __init__(self, words: list[str], odds: np.ndarray):
        super().__init__()
        self.words, self.odds = words, odds
        self.sums = np.concatenate([[0.0], np.cumsum(odds)])

    def __missing__(self, word: str) -> float:
        at = bisect_left(self.words, word)
        known = at < len(self.words) and self.words[at] == word
        weight = float(self.odds[at] if known else self._by_beginning(word, at)) - TOLL
        if len(self) < CACHED_WORDS:
            self[word] = weight
        return weight

    def _by_beginning(self, word: str, at: int) -> float:
        """Mean weight of the known words that share the longest beginning with ``word``."""
        shared = max((len(os.path.commonprefix([word, near]))
                      for near in self.words[max(0, at - 1):at + 1]), default=0)
        if shared < LEAST_BEGINNING:
            return 0.0
        first = bisect_left(self.words, word[:shared])
        end = bisect_left(self.words, word[:shared] + chr(0x10FFFF))
        return (self.sums[end] - self.sums[first]) / (end - first + ADDED_WORDS)


def passages(weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches, as first index, last index and sum, in one pass.

    Each candidate keeps the sums before and after it. A new one is merged with the nearest
    earlier one that began lower, if the stretch from there to here ends higher than it did.
    Every candidate remembers that earlier one, so none is looked at again and again.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, weight in enumerate(weights):
        before, total = total, total + weight
        if weight <= 0:
            continue
        first, low, high = i, before, total
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k = found[k][4]
            elif found[k][3] >= high:
                break
            else:
                first, _, low, _, lower = found[k]
                del found[k:]
                k = lower
        found.append((first, i, low, high, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _chosen(labels: DataFrame, label: str) -> DataFrame:
    """Ids and labels of at most ``MAX_TRAINING_DOCUMENTS`` documents, chosen by hash."""
    return (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
            .orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS))


def fit_words(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """All words of ``texts`` in order, and how strongly each speaks for a toxic text.

    ``texts`` has ``text`` and the ``label`` 1 or 0. A word counts once per text.
    """
    toxic, clean = texts.agg(F.count_if(F.col("label") == 1),
                             F.count_if(F.col("label") != 1)).first()
    if not toxic or not clean:
        return [], np.zeros(0)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    counts = (texts.select("label", F.explode(words).alias("word")).groupBy("word")
              .agg(F.count_if(F.col("label") == 1).alias("t"), F.count(F.lit(1)).alias("n")))
    prior = PRIOR_SHARE * clean
    share = F.col("n") / (toxic + clean)
    # With and without the word, among toxic and among other texts.
    hits = F.col("t") + prior * share
    misses = toxic - F.col("t") + prior * (1 - share) + 0.5
    others = F.col("n") - F.col("t") + prior * share
    rest = clean - F.col("n") + F.col("t") + prior * (1 - share) + 0.5
    odds = F.log(hits / misses) - F.log(others / rest)
    variance = 1 / hits + 1 / misses + 1 / others + 1 / rest
    # The expected log-odds if those of all words vary around 0 with variance 1.
    found = counts.select("word", (odds / (1 + variance)).alias("odds")).toPandas()
    found = found.sort_values("word")
    return found["word"].tolist(), found["odds"].to_numpy(float)


def find_passages(spark: SparkSession, text: Column,
                  known: tuple[list[str], np.ndarray]) -> Column:
    """Struct of the number of words, the best passage's weight and all passages."""
    shared = spark.sparkContext.broadcast(known)

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = Weights(*shared.value)
        for batch in batches:
            rows = []
            for one in batch:
                words = WORD.findall((one or "").lower())
                # A word repeated on the spot adds no evidence.
                found = passages([-TOLL if w == last else weights[w]
                                  for w, last in zip(words, [None, *words])])
                rows.append((len(words), max((p[2] for p in found), default=0.0), found))
            yield pd.DataFrame(rows, columns=["n_words", "best", "passages"])

    return scan(text)


def usual_best(words: np.ndarray, best: np.ndarray) -> tuple[float, float, float]:
    """What the best passage of a harmless text weighs: start, slope by log length, and scale.

    The best of many stretches follows a Gumbel distribution, whose centre grows with the
    logarithm of their number. The few highest are left out as likely mislabelled.
    """
    if len(best) < 3:
        return 0.0, 0.0, 1.0
    usual = best <= np.quantile(best, 0.95)
    length = np.log(np.maximum(words[usual], 1.0))
    slope = max(0.0, float(np.cov(length, best[usual])[0, 1] / max(length.var(), 1e-9)))
    start = float((best[usual] - slope * length).mean())
    rest = best[usual] - start - slope * length
    return start, slope, max(0.5, float(rest.std()) * math.sqrt(6) / math.pi)


def excess(found: Column, start: float, slope: float, scale: float) -> Column:
    """How far a document's passages stand above the usual best of one of its length.

    In units of the scale: the best passage's, or the sum over all that are significant.
    """
    def above(weight: Column) -> Column:
        length = F.log(F.greatest(found["n_words"], F.lit(1)).cast("double"))
        return (weight - start - slope * length) / scale

    return F.greatest(above(found["best"]), F.aggregate(
        found["passages"], F.lit(0.0), lambda total, p: total + F.when(
            above(p["weight"]) > SIGNIFICANT, above(p["weight"])).otherwise(0.0)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the curve from evidence to the probability of label 1."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """Add ``passages`` and ``score``, the probability of label 1, to ``docs``.

    ``labels`` has ``doc_id`` and the label; a bounded sample of them is used for fitting.
    Without labels of both kinds every score is the share of label 1, or 0 without any. NULL
    and empty texts have no passages and get the score of the least evidence.
    """
    spark = docs.sparkSession
    chosen = F.broadcast(_chosen(labels, label))
    # Of equal texts with different labels the largest label counts.
    training = (docs.select("doc_id", F.col(text).alias("text")).join(chosen, "doc_id")
                .groupBy("text").agg(F.max("label").alias("label"))
                .repartition(spark.sparkContext.defaultParallelism).checkpoint())
    known = fit_words(training)
    sample = (training.select("label", find_passages(spark, F.col("text"), known).alias("f"))
              .select("label", "f.n_words", "f.best", "f.passages").checkpoint())
    narrow = sample.select("label", "n_words", "best").toPandas()
    clean = narrow[narrow["label"] != 1]
    usual = usual_best(clean["n_words"].to_numpy(float), clean["best"].to_numpy(float))
    evidence = sample.select("label", excess(F.struct("n_words", "best", "passages"), *usual)
                             .alias("x")).toPandas()
    y = (evidence["label"] == 1).to_numpy(float)
    if known[0]:
        start, slope = _logistic(evidence["x"].to_numpy(float), y)
    else:
        share = float(y.mean()) if len(y) else 0.0
        start, slope = (math.log(share / (1 - share)) if 0 < share < 1 else 40 * (2 * share - 1)), 0.0
    found = docs.withColumn("passages", find_passages(spark, F.col(text), known))
    score = 1 / (1 + F.exp(-(start + slope * excess(F.col("passages"), *usual))))
    return found.withColumn("score", score).withColumn("passages", F.col("passages.passages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").where(~held_out)
    return score_documents(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")
