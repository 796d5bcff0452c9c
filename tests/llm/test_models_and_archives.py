"""Archives, URLs, learned scores and subword pieces. All texts and URLs are made up."""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import os
import random
import time
import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staymart.llm import (piece_sampling, quality_cotraining, toxicity, url_reputation,
                          warc_packages)


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "é" * 600
    pages = [(1, "http://a.example/\nx", page), (5, "http://b.example/", page), (3, None, page),
             (4, "u", None), (6, "u", ""), (7, "u", "short"), (8, "v", "short"),
             (9, "w", "\r\n\r\n" * 300), (None, "n", page)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    rows = {r["page_id"]: r for r in warc_packages.archived_pages(spark, str(tmp_path)).collect()}
    assert len(rows) == len(pages)
    assert {k: r["refers_to"] for k, r in rows.items() if r["record_type"] == "revisit"} == {
        1: 5, 3: 5, None: 5}
    assert {k: r["payload_digest"] for k, r in rows.items()} == {
        k: hashlib.sha1((html or "").encode()).hexdigest() for k, _, html in pages}
    assert [rows[k]["payload_bytes"] for k in (1, 4, 7, 9)] == [1200, 0, 5, 1200]


def foreign_record(kind, name, body, *fields):
    """A record as other software writes it; made up for the test."""
    head = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *fields,
            f"Content-Length:{len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_packages_of_other_software_are_read_in_full(spark, tmp_path, monkeypatch):
    answer = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    http = "Content-Type: application/http; msgtype=response"
    records = [foreign_record("warcinfo", "info", b"software: x"),
               *[foreign_record("response", f"r{i}", answer + b"%d" % i * 50_000, http,
                                f"WARC-Target-URI: http://a.example/{i}",
                                "WARC-Payload-Digest: sha256:00") for i in range(4)],
               foreign_record("resource", "file", b"\r\n\r\nplain", "Content-Type: text/plain"),
               foreign_record("revisit", "again", b"", "WARC-Refers-To: <urn:uuid:r1>",
                              "WARC-Payload-Digest: sha1:" + "AB" * 20)]
    packed = [gzip.compress(r) for r in records]
    starts = [0, *itertools.accumulate(map(len, packed))]
    # The usual index lists answers only, with numbers as text.
    index = "".join(f'example,a)/{i} 2020010100000{i} {{"url": "http://a.example/{i}", "filename": '
                    f'"one.warc.gz", "offset": "{starts[i + 1]}", "length": "9"}}\n'
                    for i in range(4))
    path = str(tmp_path / "foreign.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/one.warc.gz", b"".join(packed))
        package.writestr("archive/two.warc", b"".join(records))
        package.writestr("archive/none.warc", b"")
        package.writestr("indexes/index.cdx.gz", gzip.compress(b"!meta {}\n" + index.encode()))
        package.writestr("datapackage.json", "{}")
    monkeypatch.setattr(warc_packages, "SPAN_BYTES", 300)
    spans = next(warc_packages._spans(iter([pd.DataFrame({"path": [path]})])))
    assert len(spans) > 3
    for found in (pd.concat(warc_packages._records(iter([spans]))), warc_packages.read_packages(
            spark.createDataFrame([(path,)], "path string")).toPandas()):
        assert len(found) == 2 * len(records)
        rows = {r.record_id.removeprefix("urn:uuid:"): r for r in found.itertuples()}
        assert rows["r3"].payload == b"3" * 50_000 and rows["r3"].uri == "http://a.example/3"
        assert rows["file"].payload == b"\r\n\r\nplain" and rows["info"].record_type == "warcinfo"
        assert rows["again"].refers_to == "urn:uuid:r1" and rows["again"].payload is None
        assert rows["again"].payload_sha1 == "ab" * 20 and pd.isna(rows["again"].payload_bytes)


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_packages(wide):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"a note"
        with package.open("a/b", "w", force_zip64=wide) as member:
            member.write(b"stored bytes")
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    data.size = lambda: len(data.getvalue())
    found = warc_packages.members(data)
    assert list(found) == ["a/b"]
    start, length = found["a/b"]
    assert data.getvalue()[start:start + length] == b"stored bytes"


def test_urls_follow_the_longest_rule_then_the_hosts_record(spark):
    urls = {"http://WWW.Example.com/en/x?y": ("www.example.com/en/", "allow"),
            "https://m.example.com/en/": ("example.com/en/", "block"),
            "http://example.com/de/": ("com/", "allow"), "http://a.net/es/1": ("net/es/", "block"),
            "http://spam.org/a#b": (None, "block"), "http://fine.org?q=://z": (None, "allow"),
            "notcom.org/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, verdict string")
    outcomes = [("spam.org", i % 20 > 0) for i in range(200)] + [
        (f"h{i % 30}.org", i % 11 == 0) for i in range(900)] + [("fine.org", True), (None, True)]
    bad = url_reputation.bad_hosts(spark.createDataFrame(outcomes, "host string, bad boolean"))
    found = {r["url"]: (r["rule"], r["verdict"])
             for r in url_reputation.judge_urls(pages, bad).collect()}
    assert found == urls


def test_hosts_are_blocked_for_what_their_pages_show(spark):
    rnd = random.Random(4)
    good, bad = "calm text here reads well".split(), "junk *** buy %%% now".split()
    labelled = spark.createDataFrame(
        [(" ".join(rnd.choices(bad if i % 4 == 0 else good, k=30)), i % 4 == 0) for i in range(200)]
        + [(None, True), ("calm", None)], "text string, bad boolean")
    hosts = {"spam.org:80": 1.0, "fine.org": 0.1, "10.0.0.1": 1.0, "10.0.0.2": 0.0}
    pages = [(f"http://{host}/{i}", f"<style>junk</style><p>{' '.join(rnd.choices(words, k=20))}</p>")
             for host, rate in hosts.items() for i in range(60)
             for words in [bad if i < 60 * rate else good]]
    outcomes = url_reputation.page_outcomes(spark.createDataFrame(
        pages + [(None, None), ("http://e.org", "")], "url string, html string"), labelled)
    rates = dict(outcomes.groupBy("host").agg(F.avg(F.col("bad").cast("int"))).collect())
    assert rates == {**hosts, "": 1.0, "e.org": 1.0}
    blocked = {r["host"] for r in url_reputation.bad_hosts(outcomes).collect()}
    assert blocked == {"spam.org:80", "10.0.0.1"}


def test_registered_domains(spark):
    hosts = {"a.b.example.com": "example.com", "x.shop.co.uk:8080": "shop.co.uk",
             "me@www.example.com:1": "example.com", "10.0.0.1:80": "10.0.0.1", "[::1]": "[::1]",
             "localhost": "localhost", "": ""}
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        "host", url_reputation.registered_domain(F.col("host")))
    assert dict(found.collect()) == hosts


def test_passages_match_search_over_all_stretches():
    rnd = random.Random(2)
    for _ in range(300):
        weights = [rnd.choice([-3, -2, -1, 1, 2, 4]) for _ in range(rnd.randint(0, 14))]

        def best(lo, hi):
            """The best and shortest stretch, then those on either side of it."""
            spans = [(sum(weights[a:b]), a - b, -a, a, b) for a in range(lo, hi)
                     for b in range(a + 1, hi + 1)]
            total, _, _, a, b = max(spans, default=(0, 0, 0, 0, 0))
            return [] if total <= 0 else best(lo, a) + [total] + best(b, hi)

        assert sum(p[2] for p in toxicity.passages(weights)) == sum(best(0, len(weights)))
        assert max((p[2] for p in toxicity.passages(weights)), default=0) == max(
            best(0, len(weights)), default=0)


def test_passages_of_long_texts_take_time_in_proportion():
    """Mostly harmless words with rare toxic ones leave very many candidates."""
    def seconds(words):
        weights = [1.0 if i % 3 == 0 else -1.1 for i in range(words)]
        began = time.process_time()
        assert len(toxicity.passages(weights)) == (words + 2) // 3
        return time.process_time() - began

    seconds(10_000)
    assert seconds(400_000) < 12 * seconds(100_000) + 0.2


def test_equal_texts_with_different_labels_count_as_toxic(spark):
    # Made-up words.
    texts = [(i, f"{'vile' if i % 2 else 'kind'} word{i % 7}") for i in range(60)]
    docs = spark.createDataFrame(texts + [(i + 100, t) for i, t in texts], "doc_id long, text string")
    labels = [(i, i % 2) for i, _ in texts] + [(i + 100, 0) for i, _ in texts]
    scores = [toxicity.score_documents(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
              .orderBy("doc_id").select("score").collect() for rows in (labels, labels[::-1])]
    assert scores[0] == scores[1]
    assert scores[0][1]["score"] > 0.5 > scores[0][0]["score"]


def prose(rnd, n, more=()):
    words = [rnd.choice(["alpha", "bravo", "delta", "gamma", "kilo", "lima"]) for _ in range(n)]
    return " ".join(words + list(more))


def test_toxicity_is_learned_and_odd_texts_get_a_score(spark):
    rnd = random.Random(3)
    rows = [(i, prose(rnd, rnd.randint(5, 300), ["zorgling"] * (i % 5 == 0))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(1000, None)],
                                   "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels).collect()}
    right = sum((scores[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 195 and 0 <= scores[1000] == scores[1001] < 0.3
    none = toxicity.score_documents(docs, labels.where("false"))
    assert none.where("score > 0.01 or score is null").count() == 0


def test_harmless_words_that_begin_like_toxic_ones_stay_harmless(spark):
    rnd = random.Random(4)
    # Made-up texts: "moron" and "zz" mark the toxic ones, "morocco" and "moral" do not.
    kinds = [["moron"], ["zz"], ["morocco"], ["moral"], [], []]
    rows = [(i, prose(rnd, rnd.randint(5, 100), kinds[i % 6])) for i in range(900)]
    unseen = [(1000, prose(rnd, 40, ["morose"])), (1001, prose(rnd, 40, ["moronic"]))]
    docs = spark.createDataFrame(rows + unseen, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 < 2)) for i in range(600)],
                                   "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels).collect()}
    assert [i for i in range(600, 900) if (scores[i] >= 0.3) != (i % 6 < 2)] == []
    assert scores[1000] < 0.3 and scores[1000] <= scores[1001]


def test_quality_is_learned_from_both_views(spark):
    rnd = random.Random(5)
    rows = [(i, prose(rnd, 60) if i % 3 else prose(rnd, 60).replace(" ", " | "), "s", "en", 60)
            for i in range(600)] + [(1000, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n long")
    views = quality_cotraining.with_text_view(docs).select(
        "doc_id", "text_view", quality_cotraining.metadata_view(
            F.col("source"), F.col("lang"), F.col("n")).alias("metadata_view"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)],
                                   "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality"]
              for r in quality_cotraining.score_quality(views, labels).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 600)) >= 396
    assert 0 <= scores[1000] <= 1
    assert quality_cotraining.score_quality(views, labels.where("quality = 1")).where(
        "quality = 1").count() == 601


def test_quality_is_learned_from_words_alone(spark):
    # Both kinds of text have words of the same lengths in lines of the same length.
    rnd = random.Random(8)
    kinds = ("evil hate spam junk".split(), "good calm text here".split())
    rows = [(i, " ".join(rnd.choice(kinds[i % 2] + ["some", "more", "else"]) for _ in range(40)))
            for i in range(600)]
    docs = quality_cotraining.with_text_view(spark.createDataFrame(rows, "doc_id long, text string"))
    views = docs.withColumn("metadata_view", F.array(F.lit(1.0)))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = quality_cotraining.score_quality(views, labels).where("doc_id >= 200")
    assert scores.where((F.col("quality") >= 0.5) == (F.col("doc_id") % 2 == 1)).count() >= 392


def test_views_teach_each_other_on_all_unlabelled_documents(spark):
    # Only the texts of a small source, which has no labels, are clear; the other view must
    # learn from them that the source is good.
    small = F.col("id").between(35000, 35003)
    sign = F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0)
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.array(F.when(small, 9.0).when(F.col("id") < 200, sign).otherwise(0.0)).alias("text_view"),
        F.array(small.cast("double")).alias("metadata_view"))
    labels = spark.range(200).select(F.col("id").alias("doc_id"),
                                     (F.col("id") % 2 == 0).cast("int").alias("quality"))
    logits = dict(quality_cotraining.score_quality(docs, labels).groupBy(
        F.col("metadata_view")[0].alias("small")).agg(F.avg("metadata_logit")).collect())
    assert logits[1.0] > logits[0.0] + 0.5


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL), "rb") as model:
        return piece_sampling.Vocabulary(model.read())


TEXTS = ["Hello  world ", " \n\n▁ x\t\r", None, "", "漢字かな😀\x00", "a" * 300 + " b" * 90, "▁▁", "é e"]


def test_pieces_decode_to_the_text_whatever_the_batch(vocabulary, monkeypatch):
    keys = range(len(TEXTS))
    together = piece_sampling.encode(vocabulary, TEXTS, keys)
    for key, text, ids in zip(keys, TEXTS, together):
        assert piece_sampling.decode(vocabulary, ids.tolist()) == (text or "")
        alone = piece_sampling.encode(vocabulary, [text], [key])[0]
        assert alone.tolist() == ids.tolist()
    monkeypatch.setattr(piece_sampling, "BATCH_CHARS", 50)
    for text, ids in zip(TEXTS, piece_sampling.encode(vocabulary, TEXTS, keys)):
        assert piece_sampling.decode(vocabulary, ids.tolist()) == (text or "")


def test_pieces_are_drawn_by_their_weights(vocabulary):
    pieces = {t.decode("utf-8", "replace"): i for i, t in enumerate(vocabulary.texts)
              if vocabulary.weights[i] > 0}
    word, chances = " then", Counter()
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        parts = [word[a:b] for a, b in zip(at, at[1:])]
        if all(p in pieces for p in parts):
            ids = tuple(pieces[p] for p in parts)
            chances[ids] = 1.0
            for i in ids:
                chances[ids] *= vocabulary.weights[i]
    drawn = Counter(tuple(i.tolist()) for i in piece_sampling.encode(
        vocabulary, ["then"] * 50_000, range(50_000)))
    assert set(drawn) <= set(chances)
    for ids, weight in chances.items():
        assert drawn[ids] / 50_000 == pytest.approx(weight / sum(chances.values()), abs=0.01)


def test_pieces_of_a_table(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(None, "x")],
                                 "doc_id long, text string")
    rows = piece_sampling.tokenized(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and all(r["lossless"] for r in rows)
