"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most ``r`` bits differ in at most ``r // s`` bits of one of
their ``s`` segments. Each fingerprint is therefore stored under the value of every segment,
and looked up under all values within that small distance; what is found is checked on all 64
bits. Copies share a fingerprint and are looked up once.

Many different fingerprints under one value would be compared pair by pair. Those of such
crowded values are instead filed under every 64-bit value within half the distance: two of
them meet there if and only if they are close enough, and each value links them to one
fingerprint, so no pairs arise. No fingerprint is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.tables import document_key, free_name, read
from staymart.operators.components import smallest_reachable

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS
# Fingerprints under one segment value up to which they are compared pair by pair.
CROWD = 32
# Shingles whose bits are added up at once, which bounds the memory for long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A bit is 1 if more than half of the shingles' hashes have it. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, last, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
             for i in range(start, min(start + BLOCK, last))), dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * counts > last, bitorder="little")
    return int(majority.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, name: str, text: str, shingle_words: int) -> DataFrame:
    """Add the column ``name`` with each text's fingerprint."""
    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.withColumn(name, prints(F.col(text)))


def _segment(value: Column, number: int) -> Column:
    """Segment ``number`` of a fingerprint, counted from its lowest bits."""
    return F.shiftrightunsigned(value, number * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _flipped(value: Column, bits: int, distance: int) -> Column:
    """Array of all values within ``distance`` changed bits among the lowest ``bits``."""
    ball = F.array(value)
    for _ in range(distance):
        ball = F.array_distinct(F.flatten(F.transform(ball, lambda v: F.concat(
            F.array(v), F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), lambda b: v.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), b)))))))
    return ball


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS,
                       crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column ``print`` of distinct values. Two fingerprints that close are
    linked directly or over others that are linked likewise. ``max_bits`` must be even, so
    that crowded fingerprints can meet halfway.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    reach = max_bits // SEGMENTS
    own = prints.select("print", F.posexplode(F.array(
        *[_segment(F.col("print"), s) for s in range(SEGMENTS)])).alias("segment", "value"))
    sizes = own.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("size"))
    crowded = sizes.where(F.col("size") > crowd).select("segment", "value").checkpoint()
    table = (own.join(crowded, ["segment", "value"], "left_anti")
             .unionByName(crowded.withColumn("print", F.lit(None).cast("long")))
             .withColumnRenamed("print", "found"))
    probes = own.select("print", "segment", F.explode(
        _flipped(F.col("value"), SEGMENT_BITS, reach)).alias("value"))
    found = (probes.join(table, ["segment", "value"])
             .where(F.col("found").isNull()
                    | ((F.col("found") < F.col("print"))
                       & (F.bit_count(F.col("found").bitwiseXOR(F.col("print"))) <= max_bits)))
             .select("print", "found").checkpoint())
    links = found.where(F.col("found").isNotNull()).select(F.col("print").alias("a"),
                                                           F.col("found").alias("b"))
    halfway = (found.where(F.col("found").isNull()).select("print").distinct()
               .select("print", F.explode(_flipped(F.col("print"), 64, max_bits // 2))
                       .alias("middle")))
    lowest = halfway.groupBy("middle").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n"))
    met = lowest.where(F.col("n") > 1).select("middle", "b")
    return links.unionByName(halfway.join(met, "middle").select(F.col("print").alias("a"), "b")
                             .where(F.col("a") != F.col("b")))


def groups(printed: DataFrame, doc_id: str, name: str, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per distinct fingerprint: ``print``, and ``component``, its group's least id.

    ``printed`` has the fingerprints in the column ``name``.
    """
    prints = (printed.groupBy(F.col(name).alias("print")).agg(F.min(doc_id).alias("least"))
              .checkpoint())
    joined = smallest_reachable(close_fingerprints(prints.select("print"), max_bits))
    grouped = (prints.join(joined, F.col("print") == F.col("node"), "left")
               .select("print", "least", F.coalesce("component", "print").alias("group")))
    least = grouped.groupBy("group").agg(F.min("least").alias("component"))
    return grouped.join(least, "group").select("print", "component").checkpoint()


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of near duplicates.

    Texts without words, NULL included, are duplicates of each other. Rows without an id stay
    only if no other row of their group has one. Of rows with equal id and text one stays.
    """
    key, name = free_name(docs, "document"), free_name(docs, "print")
    printed = (with_fingerprints(docs.select(doc_id, text), name, text, SHINGLE_WORDS)
               .select(document_key(doc_id, text).alias("document"), F.col(name).alias("print"))
               .checkpoint())
    chosen = (groups(printed, "document", "print")
              .select(F.col("component").alias(key)).distinct())
    return (docs.withColumn(key, document_key(doc_id, text)).join(chosen, key)
            .dropDuplicates([key]).select(*docs.columns))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and smallest near-duplicate id of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    printed = with_fingerprints(docs, "print", "text", SHINGLE_WORDS).select("doc_id", "print")
    printed = printed.checkpoint()
    return (printed.join(groups(printed, "doc_id", "print"), "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.col("component").alias("component_id")))
