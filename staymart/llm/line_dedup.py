"""Drop lines that many documents share, such as notices, menus and signatures.

Only hashes of lines travel. They are range-partitioned by hash and document and sorted by
position within, so the copies of a very common line lie side by side in as many partitions
as they need. One pass over each partition marks a line's first place in every document, and
the partitions' counts are then merged. The sorted hashes are stored, so that texts are split
once and a common line is looked up where its copies lie. What comes back for each document is
a bitmap of the lines to keep, in which stretches without a dropped line take no room.

A collision of two 64-bit hashes would treat two different lines as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.llm.tables import document_key, free_name, read, small_side
from staymart.llm.text import BLANKS, ascii_lower, let

MIN_DOCUMENTS = 10
MIN_CHARS = 1
ALL_KEPT = -1


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashes(text: Column, min_chars: int) -> Column:
    """Hash of each line without case and outer blanks; NULL for lines that are too short."""
    trimmed = F.transform(lines_of(ascii_lower(text)), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(trimmed, lambda line: F.when(F.char_length(line) >= min_chars,
                                                    F.xxhash64(line)))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                 keep_first: bool = False) -> DataFrame:
    """Which lines to keep, for each document that loses any: ``document, keep``.

    Lines count as equal without regard to the case of A to Z and to blanks around them. A
    line of at least ``min_chars`` characters in at least ``min_documents`` documents is
    dropped wherever it stands, or with ``keep_first`` everywhere but at its first place in
    the document with the smallest id. ``keep`` maps the number of each block of 64 lines
    that has a dropped one to its bits, lowest first; a bit is 1 for a line to keep.
    """
    lines = (docs.select(document_key(doc_id, text).alias("document"),
                         F.posexplode(_hashes(F.col(text), min_chars)).alias("position", "line"))
             .where(F.col("line").isNotNull()))
    inside = Window.partitionBy("line", "document").orderBy("position")
    ordered = (lines.repartitionByRange("line", "document")
               .sortWithinPartitions("line", "document", "position")
               .withColumn("is_first", F.row_number().over(inside) == 1).checkpoint())
    shared = small_side(ordered.where("is_first").groupBy("line")
                        .agg(F.count(F.lit(1)).alias("documents"),
                             F.min(F.struct("document", "position")).alias("first"))
                        .where(F.col("documents") >= min_documents).select("line", "first"))
    dropped = ordered.join(shared, "line")
    if keep_first:
        dropped = dropped.where(F.struct("document", "position") != F.col("first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    blocks = (dropped.groupBy("document", F.floor(F.col("position") / 64).cast("int").alias("block"))
              .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return (blocks.groupBy("document")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep")))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit is 1 in ``keep``; all of them if it is NULL."""
    def chosen(lines: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")),
                             lambda block: F.coalesce(keep[block], F.lit(ALL_KEPT).cast("long")))
        return let(blocks, lambda bits: F.filter(lines, lambda _, i: F.getbit(
            F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 1))

    return let(lines_of(text), lambda lines: F.when(keep.isNull(), lines)
               .otherwise(chosen(lines)))


def with_kept_lines(docs: DataFrame, name: str, doc_id: str = "doc_id", text: str = "text",
                    **options) -> DataFrame:
    """Add the array ``name`` of the lines that each document keeps.

    Takes the options of :func:`keep_bitmaps`. Rows with equal id and text are one document.
    """
    key, keep = free_name(docs, "document"), free_name(docs, "keep")
    bitmaps = (keep_bitmaps(docs, doc_id, text, **options)
               .select(F.col("document").alias(key), F.col("keep").alias(keep)))
    return (docs.withColumn(key, document_key(doc_id, text)).join(bitmaps, key, "left")
            .withColumn(name, kept_lines(F.col(text), F.col(keep))).drop(key, keep))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each line that many documents share left only at its first place.

    All rows and columns stay. A text may become empty; NULL becomes an empty text only if
    it had lines to lose, so it stays NULL.
    """
    lines = free_name(docs, "lines")
    cleaned = with_kept_lines(docs, lines, doc_id, text, keep_first=True)
    kept = F.when(F.col(text).isNotNull(), F.array_join(lines, "\n"))
    return cleaned.withColumn(text, kept).select(*docs.columns)


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after removal of all shared lines, and a digest of what stays."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    kept = with_kept_lines(docs, "lines")
    n_lines = F.size(lines_of(F.col("text"))).cast("long")
    return kept.select("doc_id", n_lines.alias("n_lines"),
                       (n_lines - F.size("lines")).alias("n_dropped"),
                       F.sha2(F.array_join("lines", "\n"), 256).alias("kept_sha256"))
