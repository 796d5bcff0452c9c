"""Document operators against plain versions, on small tables with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from staymart.llm import (decontamination, line_dedup, quality_rules, sharding, simhash_dedup)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
BLANKS = " \t\n\x0b\f\r"
RANDOM = random.Random(4)
VOCABULARY = ["".join(RANDOM.choice("abcdeéß") for _ in range(RANDOM.randint(2, 6)))
              for _ in range(300)]


def prose(n: int, seed: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(VOCABULARY) for _ in range(n))


def table(spark, texts):
    rows = [(i, t, "en", f"host{i}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


ODD = [None, "", " \n\t ", "one", "É ß x", "a\n\na\nA \n", prose(30_000, 1), prose(40, 2),
       prose(40, 2), "same " * 50]


def clashing(df):
    """Columns named as the operators' own helpers."""
    for name in ("rules", "verdict", "failed", "document", "keep", "lines", "print", "host",
                 "bad_host", "shard"):
        df = df.withColumn(name, df["source"])
    return df


FILTERS = [quality_rules.keep_good_documents, line_dedup.drop_shared_lines,
           simhash_dedup.keep_one_of_each]


@pytest.mark.parametrize("keep", FILTERS)
def test_filters_handle_odd_rows_and_names(spark, keep):
    docs = clashing(table(spark, ODD)).unionByName(clashing(
        spark.createDataFrame([(None, None, None, None, None)] * 2 + [(7, ODD[7], "en", "s", None)],
                              DOCUMENTS)))
    kept = keep(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 7").count() >= 1
    assert keep(docs.where("false")).count() == 0


def test_quality_counts_match_plain_counting(spark):
    texts = ODD + [prose(30, 3) + " " + prose(30, 3), "x | y\nx | y\n#\n#"]
    rows = table(spark, texts).select("doc_id", quality_rules.measures(F.col("text")).alias("m"))
    rows = rows.select("doc_id", "m.*").collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1
                    for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip(BLANKS)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), text[:50]


def test_host_with_many_failures_loses_good_documents_too(spark):
    good = [(i, prose(30, i), "en", host, None) for i in range(60)
            for host in ("fine", "bad") if host == "fine" or i < 5]
    failed = [(i, "short", "en", "bad", None) for i in range(100, 160)]
    docs = spark.createDataFrame(good + failed + [(999, "short", "en", "new", None),
                                                  (998, prose(30, 9), "en", "new", None)], DOCUMENTS)
    kept = Counter(r["source"] for r in quality_rules.keep_good_documents(docs).collect())
    assert kept == {"fine": 60, "new": 1}


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines_match_plain_removal(spark, keep_first):
    rnd = random.Random(1)
    lines = ["Common line", " common LINE\t", "rare", "É", "é", "", "x" * 200]
    texts = ["\n".join(rnd.choice(lines + [prose(4, k)]) for k in range(rnd.randint(1, 150)))
             for _ in range(40)] + [None, ""]
    found = {r["doc_id"]: r["kept"] for r in line_dedup.with_kept_lines(
        table(spark, texts), "kept", keep_first=keep_first).collect()}
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            places[lower(line).strip(BLANKS)].append((i, k))
    for i, text in enumerate(texts):
        expected = []
        for k, line in enumerate((text or "").split("\n")):
            at = places[lower(line).strip(BLANKS)]
            shared = lower(line).strip(BLANKS) and len({d for d, _ in at}) >= 10
            if not shared or keep_first and at[0] == (i, k):
                expected.append(line)
        assert found[i] == expected


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_majority():
    for text in ODD[:6] + ODD[7:]:
        assert simhash_dedup.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [0, 2, 32])
def test_close_fingerprints_match_all_pairs(spark, crowd):
    rnd = random.Random(crowd)
    prints = {rnd.getrandbits(64) for _ in range(30)} | {0}
    for base in list(prints)[:12]:
        for _ in range(15):
            value = base
            for _ in range(rnd.randint(0, 4)):
                value ^= 1 << rnd.randrange(64)
            prints.add(value)
    ids = sorted(prints)
    root = {p: p for p in ids}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in ids:
        for b in ids:
            if (a ^ b).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    signed = {p - 2 ** 64 if p >> 63 else p: p for p in ids}
    df = spark.createDataFrame([(s,) for s in signed], "print long")
    links = simhash_dedup.close_fingerprints(df, 2, crowd)
    found = simhash_dedup.smallest_reachable(links).collect()
    groups = defaultdict(set)
    for row in found:
        groups[row["component"]].add(signed[row["node"]])
    expected = defaultdict(set)
    for p in ids:
        expected[find(p)].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(
        sorted(g) for g in expected.values() if len(g) > 1)


def test_one_of_each_group_of_copies_stays(spark):
    text = prose(200, 5)
    docs = table(spark, [text, text, prose(200, 6), None, "", text])
    assert sorted(r["doc_id"] for r in simhash_dedup.keep_one_of_each(docs).collect()) == [0, 2, 3]


def similarity(a, b):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_quotations_match_plain_search(spark):
    items = [prose(n, 100 + n) for n in (12, 30, 60)] + ["too short", None]
    changed = items[2].split()
    changed[30] = "other"
    worse = items[1].split()
    worse[10] = worse[20] = "other"
    texts = [f"{prose(50, 1)} {items[0].replace("a", "A").replace(" ", ", ")}, {prose(9, 2)}", items[1],
             f"{prose(5, 3)} {' '.join(changed)}", " ".join(worse), prose(500, 4), None, "",
             items[0] + " . " + items[2], "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["document"]["id"], r["item_id"]): r["similarity"]
             for r in decontamination.quotations(table(spark, texts), benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        for i, item in enumerate(items):
            asked = (item or "").split()
            best = max((similarity(words[k:k + len(asked)], asked)
                        for k in range(max(1, len(words) - len(asked) + 1))), default=0)
            if best >= 0.8:
                expected[d, i] = best
    assert found == pytest.approx(expected)
    kept = decontamination.drop_contaminated(clashing(table(spark, texts)), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 8]
    none = decontamination.quotations(table(spark, texts), benchmark.where("false"))
    assert none.count() == 0


def test_no_quotation_with_a_changed_word_is_lost(spark):
    items = [" ".join(f"w{i}x{k}" for k in range(49)) for i in range(400)]
    texts = [item.replace(f"w{i}x24 ", "other ") for i, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.quotations(table(spark, texts), benchmark).collect()
    assert sorted((r["document"]["id"], r["item_id"]) for r in found) == [(i, i) for i in range(400)]
    assert {r["similarity"] for r in found} == {0.8}


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = [(i, s, hash((i * 7919, s)) % 10 ** 9) for i, s in enumerate(
        ["big"] * 70 + ["small"] * 17 + [None] * 5 + ["one"])]
    df = spark.createDataFrame(rows, "id long, source string, h long")
    for shards in (4, 7):
        found = sharding.assign_shards(df, "source", "h", shards).collect()
        sizes = Counter(r["shard"] for r in found)
        assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
        for shard, size in sizes.items():
            assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
        big = Counter(r["shard"] for r in found if r["source"] == "big")
        # Each of the four sources can shift the others by a row.
        assert max(big.values()) - min(big.values()) <= 4
    assert sharding.assign_shards(df.where("false"), "source", "h").count() == 0


def test_digest_of_kept_lines(spark, tmp_path):
    table(spark, ["a\nb", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in line_dedup.shared_line_removal(spark, str(tmp_path)).collect()}
    assert rows[0]["kept_sha256"] == hashlib.sha256(b"a\nb").hexdigest()
    assert (rows[1]["n_lines"], rows[1]["n_dropped"]) == (1, 0)
