"""Clean a corpus for training and turn it into subword pieces, in five stages.

Call :func:`run` with a session and the folder of the tables. Each stage
reads what the one before it wrote and works on all of it. All but the last return rows of
``documents``; the last returns their pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staymart.llm import (decontamination, line_dedup, piece_sampling, quality_rules,
                          simhash_dedup)
from staymart.llm.tables import read
from staymart.sources.storage import shared_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a bad host."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave each line that many documents share at its first place only."""
    return line_dedup.drop_shared_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that quote an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, root, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled subword pieces of each document, checked by decoding them."""
    return piece_sampling.tokenized(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``.

    Every stage's result is written to the shared folder and read back for the next.
    """
    folder = f"{shared_root(spark)}/staymart/corpus-{uuid.uuid4().hex}"
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
