"""How strongly the words of a text speak for a label, in a table of fixed size.

Words and runs of symbols are hashed to buckets. A bucket's weight is the logarithm of how much
more often it occurs in labelled texts of one kind than in those of the other; a text is judged by
the sum over its own buckets. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.text import ascii_lower

BUCKETS = 4096
TOKEN = r"\p{L}+|[^\p{L}\s]+"


def buckets_of(text: Column) -> Column:
    """The distinct buckets of a text's words and runs of symbols; none for NULL."""
    tokens = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return F.array_distinct(F.transform(
        tokens, lambda token: F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int")))


def bucket_weights(texts: DataFrame, text: str, label: str) -> DataFrame:
    """One row with the array ``weights``, by bucket, learned from the boolean ``label``.

    Rare buckets are drawn towards a weight of 0. The last weight is that of the label itself: how
    much more frequent it is than its opposite. Rows without a label are left out. If only one
    kind is labelled, all weights are 0.
    """
    marked = F.concat(buckets_of(F.col(text)), F.array(F.lit(BUCKETS)))
    counts = (texts.where(F.col(label).isNotNull())
              .select(F.col(label).alias("label"), F.explode(marked).alias("bucket"))
              .groupBy("bucket").agg(F.count_if("label").alias("yes"),
                                     F.count_if(~F.col("label")).alias("no")))
    every = (texts.sparkSession.range(BUCKETS + 1).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0, ["yes", "no"]))
    is_word = F.col("bucket") < BUCKETS
    found = every.agg(F.sum(F.when(is_word, F.col("yes"))).alias("yes"),
                      F.sum(F.when(is_word, F.col("no"))).alias("no"),
                      F.array_sort(F.collect_list(F.struct("bucket", "yes", "no"))).alias("rows"))

    def weight(b: Column) -> Column:
        usual = (b["yes"] + b["no"]) * BUCKETS / (F.col("yes") + F.col("no"))
        word = (F.log((b["yes"] + usual) / (F.col("yes") + BUCKETS))
                - F.log((b["no"] + usual) / (F.col("no") + BUCKETS)))
        return F.coalesce(F.when(b["bucket"] < BUCKETS, F.when(usual > 0, word))
                          .otherwise(F.log(b["yes"] / b["no"])), F.lit(0.0))

    none = F.array_repeat(F.lit(0.0), BUCKETS + 1)
    return found.select(F.when((F.col("yes") > 0) & (F.col("no") > 0), F.transform("rows", weight))
                        .otherwise(none).alias("weights"))


def evidence(buckets: Column, weights: Column) -> Column:
    """Log-odds of the label for a text with these ``buckets``."""
    return F.aggregate(buckets, F.get(weights, F.lit(BUCKETS)),
                       lambda total, b: total + F.get(weights, b))
