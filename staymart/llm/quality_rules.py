"""Quality rules for documents, and verdicts on the hosts that the documents come from.

Each document is measured on its whole text and fails if it has too few words or repeats
itself too much. Failures are then counted per host. A host's failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to them, so that a host with few documents is
not judged by chance, and a host whose rate is surely above the limit loses all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.beta import fitted_prior, lower_bound
from staymart.llm.tables import free_name, read, small_side
from staymart.llm.text import BLANKS, let, split_words, window_hashes

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]"
# A host is rejected if its failure rate exceeds this share by so many standard deviations.
MAX_HOST_RATE = 0.5
DEVIATIONS = 2.0


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words which the text has at least twice.

    Only texts with an equal pair of runs are sorted to find them.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"),
                                                                         i.alias("i"))))
        twice = let(ordered, lambda runs: F.filter(runs, lambda run, k: (
            F.coalesce(F.get(runs, k - 1)["h"] == run["h"], F.lit(False))
            | F.coalesce(F.get(runs, k + 1)["h"] == run["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda run: run["i"]))
        lengths = let(starts, lambda at: F.transform(at, lambda start, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - start, F.lit(WINDOW)))))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(window_hashes(words, WINDOW), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes))
        .otherwise(F.lit(0).cast("long")))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use, and whether the text fails them."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    counts = let(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    others = F.struct(
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))
        .alias("n_dup_lines"))
    return let(F.struct(counts.alias("a"), others.alias("b")), lambda m: F.struct(
        m["a"]["n_words"].alias("n_words"), m["a"]["word_chars"].alias("word_chars"),
        m["b"]["n_symbols"].alias("n_symbols"), m["b"]["n_dup_lines"].alias("n_dup_lines"),
        m["a"]["n_repeat_words"].alias("n_repeat_words"),
        _fails(m["a"]["n_words"], m["a"]["n_repeat_words"]).alias("base_failed")))


def _fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def rejected_hosts(judged: DataFrame, host: str, failed: str,
                   max_rate: float = MAX_HOST_RATE,
                   deviations: float = DEVIATIONS) -> DataFrame:
    """Hosts whose shrunk failure rate is surely above ``max_rate``: host, failure_rate.

    The prior counts at most as ``max_rate``, so no host is rejected for what others do.
    Documents without a host are judged by their own text alone.
    """
    hosts = (judged.where(F.col(host).isNotNull())
             .groupBy(F.col(host).alias("host"))
             .agg(F.count_if(F.col(failed)).cast("double").alias("failures"),
                  F.count(F.lit(1)).cast("double").alias("documents"))).checkpoint()
    prior = hosts.agg(fitted_prior(F.col("failures"), F.col("documents")).alias("p")).scalar()
    counted = hosts.select("*", prior.alias("prior"))
    start = F.least(F.col("prior.rate"), F.lit(max_rate))
    bound = lower_bound(F.col("failures"), F.col("documents"), start, F.col("prior.weight"),
                        deviations)
    return (counted.where(bound > max_rate)
            .select("host", (F.col("failures") / F.col("documents")).alias("failure_rate")))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host is not rejected, unchanged.

    A NULL or empty text has no words and fails. Repeated rows are judged alike. The texts are
    read twice, since a host can only be judged once all its documents are; they are not
    shuffled unless very many hosts are rejected.
    """
    failed, bad_host = free_name(docs, "failed"), free_name(docs, "bad_host")
    fails = let(split_words(F.col(text)), lambda words: _fails(F.size(words),
                                                               repeated_words(words)))
    outcomes = docs.select(F.col(host), fails.alias(failed))
    bad = small_side(rejected_hosts(outcomes, host, failed).select(F.col("host").alias(bad_host)))
    return docs.where(~fails).join(bad, F.col(host) == F.col(bad_host), "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule outcome and final verdict for every document.

    The counts are stored once, so that hosts and documents are judged from the same pass
    over the texts.
    """
    measured = (read(spark, root, "documents")
                .select("doc_id", "source", measures(F.col("text")).alias("rules"))
                .select("doc_id", "source", "rules.*").checkpoint())
    bad = small_side(rejected_hosts(measured, "source", "base_failed"))
    judged = measured.join(bad, F.col("source") == F.col("host"), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("host").isNull()).alias("kept"))
