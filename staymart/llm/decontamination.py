"""Find documents that quote items of a benchmark, exactly or with small changes.

A quotation is a stretch of a document as long as the item, in words, that shares most of the
item's shingles (runs of five words, counted as often as they occur). The search narrows down
in steps:

1. A bit table of fixed size holds the hashes of all benchmark shingles. Each document looks
   its own shingles up there; a stretch without any of them has similarity 0.
2. Every shared shingle lines the document up with the item and so marks one window of the
   item's size. With at most a few changed words, the best window is among those marked.
3. Each window gets a SimHash. Fingerprints are cut into blocks, and windows are matched with
   items of their size under all blocks that differ in few bits, which finds every item
   within the radius. The radius is wide enough that similar windows practically never miss it.
4. The similarity of the shingles themselves decides.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.tables import document_key, free_name, read, small_side
from staymart.llm.text import let, window_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Size of the bit table, as a power of two, in bits.
TABLE_BITS = 20
# Fingerprints within this distance are compared. Windows right at the least similarity differ in
# about ten bits, and hardly one in 100,000 in more than this. Of the eight blocks of such a pair,
# one at least then differs in no more than two bits.
RADIUS = 23
BLOCK_BITS = 8
WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"


def _shingles(text: Column) -> Column:
    """Hashes of all shingles, in order, without case and punctuation."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")
    return let(words, lambda found: window_hashes(found, SHINGLE_WORDS))


def _slot(shingle: Column) -> Column:
    return shingle.bitwiseAND((1 << TABLE_BITS) - 1)


def _bit_table(items: DataFrame) -> Column:
    """The benchmark's shingles as an array of 64-bit words, one value for the whole query."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          _slot(F.col("shingle")).bitwiseAND(63).cast("int"))
    used = (items.select(F.explode("shingles").alias("shingle"))
            .groupBy(F.shiftright(_slot(F.col("shingle")), 6).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits")))
    words = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    sparse = used.agg(words.alias("bits")).select(F.struct("bits").alias("t"))
    return sparse.select(let(F.col("t.bits"), lambda m: F.transform(
        F.sequence(F.lit(0), F.lit((1 << TABLE_BITS - 6) - 1)),
        lambda w: F.coalesce(F.element_at(m, w), F.lit(0).cast("long")))).alias("b")).scalar()


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit as in most of the hashes."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit))
        return F.when(2 * ones > F.size(shingles),
                      F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(
                          F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), majority),
                       F.lit(0).cast("long"), lambda bits, one: bits.bitwiseOR(one))


def _numbered(shingles: Column) -> Column:
    """A set with one member per occurrence: the nth copy of a shingle counts as its own."""
    return let(F.array_sort(shingles), lambda ordered: F.transform(
        ordered, lambda h, i: F.xxhash64(h, i + 1 - F.array_position(ordered, h))))


def _blocks(fingerprint: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(64 // BLOCK_BITS - 1)), lambda k: F.struct(
        k.alias("number"), F.call_function("shiftrightunsigned", fingerprint, k * BLOCK_BITS)
        .bitwiseAND((1 << BLOCK_BITS) - 1).alias("value")))


def _near_blocks(fingerprint: Column) -> Column:
    """All blocks within ``RADIUS // (64 // BLOCK_BITS)`` = 2 changed bits."""
    bits = [0, *(1 << b for b in range(BLOCK_BITS))]
    within = {a | b for a, b in combinations_with_replacement(bits, 2)}
    changes = F.array(*[F.lit(change).cast("long") for change in sorted(within)])
    return F.flatten(F.transform(_blocks(fingerprint), lambda block: F.transform(
        changes, lambda change: F.struct(block["number"].alias("number"),
                                         block["value"].bitwiseXOR(change).alias("value")))))


def quotations(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text",
               min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The best match of each document and benchmark item that are similar enough.

    Returns ``document`` (see :func:`~staymart.llm.tables.document_key`), ``item_id``,
    ``similarity``, ``start`` (shingles before the window) and ``n_shingles``. Similarity is
    the weighted Jaccard index of the shingles. Items and documents with fewer than five
    words, or NULL, have no shingles and match nothing.
    """
    items = (benchmark.select(F.col(item_id).alias("item_id"),
                              _shingles(F.col(item_text)).alias("shingles"))
             .where(F.size("shingles") > 0)
             .withColumn("length", F.size("shingles")).distinct()
             .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    texts = docs.select(document_key(doc_id, text).alias("document"), F.col(text).alias("text"))
    own = texts.select("document", _shingles(F.col("text")).alias("shingles"))
    table = _bit_table(items)
    known = own.withColumn("bits", table).select("document", F.explode(F.filter(
        F.transform("shingles", lambda h, i: F.when(F.getbit(
            F.get("bits", F.shiftright(_slot(h), 6).cast("int")),
            _slot(h).bitwiseAND(63).cast("int")) == 1, F.struct(h.alias("h"), i.alias("at")))),
        lambda hit: hit.isNotNull())).alias("hit"))

    places = small_side(items.select("length", F.posexplode("shingles").alias("offset", "h"))
                        .distinct())
    windows = (known.select("document", "hit.h", "hit.at").join(places, "h")
               .select("document", (F.col("at") - F.col("offset")).alias("start"), "length")
               .distinct().groupBy("document")
               .agg(F.collect_list(F.struct("start", "length")).alias("windows")))
    cut = (texts.join(small_side(windows), "document")
           .select("document", "windows", _shingles(F.col("text")).alias("shingles"))
           .distinct().select("document", "shingles", F.explode("windows").alias("w"))
           .select("document", "w.*", F.slice(
               "shingles", F.greatest(F.lit(0), F.col("w.start")) + 1,
               F.col("w.length") + F.least(F.lit(0), F.col("w.start"))).alias("part"))
           .checkpoint())

    probes = cut.withColumn("print", _fingerprint(F.col("part"))).select(
        "*", F.explode(_blocks(F.col("print"))).alias("block"))
    filed = small_side(items.withColumn("item_print", _fingerprint(F.col("shingles"))).select(
        "item", "length", "item_print",
        F.explode(_near_blocks(F.col("item_print"))).alias("block")))
    described = small_side(items.select("item", "item_id",
                                        F.col("shingles").alias("item_shingles")))
    close = (probes.join(filed, ["length", "block"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("document", "start", "length", "part", "item").join(described, "item"))
    similarity = let(F.struct(_numbered(F.col("part")).alias("a"),
                              _numbered(F.col("item_shingles")).alias("b")),
                     lambda s: F.size(F.array_intersect(s["a"], s["b"]))
                     / F.size(F.array_union(s["a"], s["b"])))
    matched = (close.select("document", "item_id", "start", "length", similarity.alias("s"))
               .where(F.col("s") >= min_similarity))
    best = F.max(F.struct("s", (-F.col("start")).alias("early"), "length"))
    return (matched.groupBy("document", "item_id").agg(best.alias("best"))
            .select("document", "item_id", F.col("best.s").alias("similarity"),
                    (-F.col("best.early")).alias("start"), F.col("best.length").alias("n_shingles")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` that quote no benchmark item, unchanged."""
    key = free_name(docs, "document")
    quoting = small_side(quotations(docs, benchmark, doc_id, text)
                         .select(F.col("document").alias(key)).distinct())
    return docs.withColumn(key, document_key(doc_id, text)).join(quoting, key, "left_anti").select(
        *docs.columns)


def benchmark_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote benchmark items, with the item and how similar the passage is."""
    found = quotations(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(F.col("document.id").alias("doc_id"), "item_id", "similarity", "start",
                        "n_shingles")
