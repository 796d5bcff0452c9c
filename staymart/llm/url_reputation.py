"""Allow or block URLs by explicit rules, and by the record of their host where none fits.

A host's record is the share of its pages that turned out bad. Pages have no labels of their own:
their outcome is what the words they show tell, by documents whose quality is labelled. Hosts with few pages say
little for themselves, so their rate is shrunk towards that of their registered domain, which
is shrunk towards that of its suffix, and that towards the rate of all pages. How strongly
each level holds on to the one above it is estimated from how much the groups on that level
differ. A host is blocked only if its rate surely exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.beta import fitted_prior, lower_bound, posterior_rate
from staymart.llm.tables import free_name, read, small_side
from staymart.llm.text import ascii_lower
from staymart.llm.word_evidence import bucket_weights, buckets_of, evidence

# Host, path and verdict. A rule also holds for subdomains and for longer paths.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("net", "/fr/", "block"))
# Second-level names under which registries sell names, where the top level is a country.
SHARED_NAMES = ("ac", "co", "com", "edu", "gov", "net", "org")
MAX_BAD_RATE = 0.5
DEVIATIONS = 2.0

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Bound of what the outcome of pages is learned from.
MAX_TRAINING_DOCUMENTS = 20_000
SEED = 7
MARKUP = r"(?s)<(?:script|style)\b.*?</(?:script|style)>|<[^>]*>|&\w+;"
NUMERIC_HOST = r"^\[|^\d+(\.\d+){3}$"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A to Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1))


def path_of(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def matching_rule(host: Column, path: Column,
                  rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    Rules become part of the expression, so keep to a few hundred.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [F.when(((host == name) | F.endswith(host, F.lit(f".{name}")))
                   & F.startswith(path, F.lit(start)),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def registered_domain(host: Column, shared_names: Sequence[str] = SHARED_NAMES) -> Column:
    """The part of a host name that its owner registered: two labels, or three under a
    country's shared names such as ``co.uk``. User names and ports are no part of it, and a
    numeric address is left whole."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    labels = F.split(name, r"\.")
    shared = (F.length(F.element_at(labels, -1)) == 2) & F.get(
        labels, F.size(labels) - 2).isin(*shared_names)
    return F.when(name.rlike(NUMERIC_HOST), name).otherwise(
        F.call_function("substring_index", name, F.lit("."), F.when(shared, -3).otherwise(-2)))


def page_outcomes(pages: DataFrame, labelled: DataFrame, url: str = "url",
                  html: str = "html") -> DataFrame:
    """``host`` and the outcome ``bad`` of every page, for :func:`bad_hosts`.

    ``labelled`` has ``text`` and the boolean ``bad``. Pages that show no words are bad.
    """
    shown = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), MARKUP, " ")
    weights = bucket_weights(labelled, "text", "bad").checkpoint().scalar()
    read_once = pages.select(host_of(F.col(url)).alias("host"), buckets_of(shown).alias("buckets"),
                             weights.alias("weights"))
    return read_once.select("host", ((F.size("buckets") == 0)
                                     | (evidence(F.col("buckets"), F.col("weights")) > 0)).alias("bad"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a quality label, as ``text, bad``: at most ``MAX_TRAINING_DOCUMENTS`` labels,
    chosen by hash."""
    chosen = (labels.where(F.col("quality").isNotNull())
              .select("doc_id", (F.col("quality") != 1).alias("bad"))
              .orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS))
    return docs.select("doc_id", "text").join(small_side(chosen), "doc_id").select("text", "bad")


def _shrunk(groups: DataFrame, above: DataFrame | None = None, key: str = "") -> DataFrame:
    """Add each group's posterior ``rate``, under that of the group ``above`` it, by ``key``."""
    prior = groups.agg(fitted_prior(F.col("bad"), F.col("pages")).alias("p")).scalar()
    known = groups.withColumn("prior", prior)
    known = (known.withColumn("start", F.col("prior.rate")) if above is None
             else known.join(above.select(key, F.col("rate").alias("start")), key))
    return known.withColumn("rate", posterior_rate(F.col("bad"), F.col("pages"), F.col("start"),
                                                   F.col("prior.weight")))


def bad_hosts(outcomes: DataFrame, max_rate: float = MAX_BAD_RATE,
              deviations: float = DEVIATIONS,
              shared_names: Sequence[str] = SHARED_NAMES) -> DataFrame:
    """Hosts to block, with their shrunk rate: ``host, rate``.

    ``outcomes`` has a row per judged page: ``host`` and the boolean ``bad``. Rows without a
    host or an outcome are left out.
    """
    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))

    hosts = (outcomes.where((F.col("host") != "") & F.col("bad").isNotNull())
             .groupBy("host").agg(F.count_if("bad").cast("double").alias("bad"),
                                  F.count(F.lit(1)).cast("double").alias("pages"))
             .withColumn("domain", registered_domain(F.col("host"), shared_names))
             .withColumn("suffix", F.when(
                 F.col("domain").rlike(NUMERIC_HOST), "").otherwise(
                     F.regexp_replace("domain", r"^[^.]*\.", ""))).checkpoint())
    domains = sums(hosts, "domain", "suffix")
    suffixes = _shrunk(sums(domains, "suffix"))
    shrunk = _shrunk(domains, suffixes, "suffix")
    judged = _shrunk(hosts, shrunk, "domain")
    bound = lower_bound(F.col("bad"), F.col("pages"), F.col("start"), F.col("prior.weight"),
                        deviations)
    return judged.where(bound > max_rate).select("host", "rate")


def judge_urls(pages: DataFrame, blocked: DataFrame, url: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, replacing such columns.

    ``blocked`` has the hosts to block where no rule fits, from :func:`bad_hosts`. URLs that
    are NULL or have no ``://`` have an empty host and path and are allowed.
    """
    address, match, bad = (free_name(pages, n) for n in ("address", "match", "bad_host"))
    parts = F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    side = small_side(blocked.select(F.col("host").alias(bad)))
    joined = (pages.withColumn(address, parts)
              .withColumn(match, matching_rule(F.col(address)["host"], F.col(address)["path"],
                                               rules)))
    joined = joined.join(side, joined[address]["host"] == side[bad], "left")
    verdict = F.coalesce(F.col(match)["verdict"],
                         F.when(F.col(bad).isNotNull(), "block").otherwise("allow"))
    return joined.withColumns({
        "host": F.col(address)["host"], "path": F.col(address)["path"],
        "rule": F.col(match)["rule"], "verdict": verdict}).drop(address, match, bad)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page, by rules and host records."""
    pages = read(spark, root, "pages")
    outcomes = page_outcomes(pages, labelled_documents(read(spark, root, "documents"),
                                                       read(spark, root, "labels")))
    return judge_urls(pages.select("page_id", "url"), bad_hosts(outcomes)).select(
        "page_id", "host", "path", "rule", "verdict")
