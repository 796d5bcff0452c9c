"""Operators against brute-force versions on small built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from staymart.functions.text import amenity_items, verification_items, words
from staymart.operators.as_of import latest_before
from staymart.operators.components import connected_components, smallest_reachable
from staymart.operators.runs import date_runs
from staymart.operators.skew import joined_rows, rows_per_key, skew_join
from staymart.plans.listing_reports import same_name_pairs


def test_skew_join_equals_plain_join(spark, scratch_dir):
    rnd = random.Random(3)
    # One hot key holds most rows of the large side; NULL keys never match.
    large = [(1, i) for i in range(300)] + [(rnd.randint(2, 20), i) for i in range(300, 400)]
    large += [(None, 999), (1, 0)]
    small = [(k, f"s{k}-{j}") for k in range(1, 25) for j in range(rnd.randint(0, 3))]
    small += [(None, "null"), (1, "s1-dup")]
    ldf = spark.createDataFrame(large, "k int, v int")
    sdf = spark.createDataFrame(small, "k int, w string")
    expected = sorted((k, v, w) for k, v in large for k2, w in small
                      if k is not None and k == k2)
    for rows_per_task in (40, 10**9):
        got = skew_join(ldf, sdf, "k", f"{scratch_dir}/{rows_per_task}",
                        rows_per_task=rows_per_task).select("k", "v", "w").collect()
        assert sorted(tuple(r) for r in got) == expected


@pytest.mark.parametrize("left_rows, right_rows", [(1, 20_000), (20_000, 1), (150, 140)])
def test_skew_join_splits_a_hot_key_on_either_side(spark, scratch_dir, left_rows, right_rows):
    left = spark.range(left_rows).select(F.lit(7).alias("k"), F.col("id").alias("a"))
    right = spark.range(right_rows).select(F.lit(7).alias("k"), F.col("id").alias("b"))
    joined = skew_join(left, right, "k", scratch_dir, rows_per_task=1_000)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert joined.distinct().count() == sum(per_task) == left_rows * right_rows
    assert max(per_task) < 0.35 * sum(per_task)


def test_skew_join_spreads_equal_rows(spark, scratch_dir):
    same = spark.range(20_000).select(F.lit(7).alias("k"), F.lit("stock comment").alias("a"))
    nights = spark.range(50).select(F.lit(7).alias("k"), F.lit(None).cast("int").alias("b"))
    joined = skew_join(same, nights, "k", scratch_dir, rows_per_task=20_000)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1_000_000
    assert len(per_task) >= 20 and max(per_task) <= 6 * 20_000


def test_skew_join_does_not_store_a_stored_side_again(spark, scratch_dir):
    spark.range(3_000).selectExpr("7 AS k", "id AS a").write.parquet(f"{scratch_dir}/stored")
    stored = spark.read.parquet(f"{scratch_dir}/stored")
    nights = spark.range(20).selectExpr("7 AS k", "id AS b")
    joined = skew_join(stored, nights, "k", f"{scratch_dir}/work", 1_000, left_stored=True)
    assert joined.distinct().count() == joined.count() == 60_000
    assert not os.path.exists(f"{scratch_dir}/work/left")


def test_skew_join_of_a_stored_table_with_itself_stores_neither_side(spark, scratch_dir):
    spark.range(90).selectExpr("id % 2 AS k", "id").write.parquet(f"{scratch_dir}/stored")
    stored = spark.read.parquet(f"{scratch_dir}/stored")
    joined = skew_join(stored.toDF("k", "a"), stored.toDF("k", "b"), "k", f"{scratch_dir}/work", 100,
                       left_stored=True, right_stored=True)
    assert joined.distinct().count() == joined.count() == 2 * 45 * 45
    assert os.listdir(f"{scratch_dir}/work") == ["key_fanout"]


def test_skew_join_drops_rows_without_a_partner_before_it_deals_them(spark, scratch_dir):
    left = spark.createDataFrame([(k, i) for i, k in enumerate([7] * 30 + [1, 2, None])],
                                 "k int, a int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate([7] * 20 + [2, 2, 3, 4, None])],
                                  "k int, b int")
    joined = skew_join(left, right, "k", scratch_dir, rows_per_task=100)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, left.join(right, "k").collect()))
    assert spark.read.parquet(f"{scratch_dir}/left").count() == 31
    assert spark.read.parquet(f"{scratch_dir}/right").count() == 22


def test_a_later_join_takes_over_the_counts_of_an_earlier_one(spark, scratch_dir):
    def table(keys, column):
        return spark.createDataFrame([(k, i) for i, k in enumerate(keys)], f"k int, {column} int")

    texts, listings = table([1, 1, 1, 2, 4, None], "a"), table([1, 1, 2, 3, None], "b")
    nights = table([1] * 40 + [2, 3, None], "c")
    skew_join(texts, listings, "k", f"{scratch_dir}/first").write.parquet(f"{scratch_dir}/joined")
    joined = spark.read.parquet(f"{scratch_dir}/joined")
    counted = joined_rows(spark, "k", f"{scratch_dir}/first")
    plain = sorted(map(tuple, joined.join(nights, "k").collect()))
    for rows_per_task in (50, 10**9):
        work = f"{scratch_dir}/{rows_per_task}"
        both = skew_join(joined, nights, "k", work, rows_per_task, left_tables=[counted])
        assert sorted(map(tuple, both.collect())) == plain
        rows = joined_rows(spark, "k", work)
        assert sorted(map(tuple, rows.collect())) == [(1, 240), (2, 1)]
    assert not set(joined.inputFiles()) & set(rows_per_key([counted], "k", "rows").inputFiles())


def test_as_of_lookup_matches_comparing_all_rows(spark):
    rnd = random.Random(6)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    events = [(i, rnd.choice([1, 2, 3]), rnd.choice(days)) for i in range(120)] + [(500, 9, days[3])]
    facts = [(key, day, rnd.choice([None, 5, 6])) for key in (1, 2) for day in rnd.sample(days, 9)]
    found = latest_before(spark.createDataFrame(events, "id int, k int, day date"),
                          spark.createDataFrame(facts, "k int, day date, price int"), "k", "day",
                          "known")
    expected = set()
    for number, key, day in events:
        before = [f for f in facts if f[0] == key and f[1] < day]
        expected.add((number, max(before, key=lambda f: f[1]) if before else None))
    assert {(r["id"], r["known"] and tuple(r["known"])) for r in found.collect()} == expected


def test_rows_of_a_join_follow_from_its_tables(spark):
    rnd = random.Random(8)
    tables = [spark.createDataFrame([(rnd.choice([None, 1, 2, 3, 4]), i) for i in range(size)],
                                    f"k int, {name} int")
              for name, size in (("a", 30), ("b", 12), ("c", 6))]
    joined = tables[0].join(tables[1], "k").join(tables[2], "k").groupBy("k").count()
    counted = rows_per_key(tables, "k", "rows")
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, joined.collect()))


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 40), rnd.randint(100, 160)) for _ in range(70)]
    edges += [(None, 100), (41, None), (42, 200), (43, 200), (44, 201)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            parent[find(("l", a))] = find(("r", b))
    groups = {}
    for a, b in edges:
        if a is not None and b is not None:
            groups.setdefault(find(("l", a)), set()).add(a)
    expected = {a: min(g) for g in groups.values() for a in g}
    df = spark.createDataFrame(edges, "listing_id int, reviewer_id int")
    labels = connected_components(df, "listing_id", "reviewer_id")
    assert {r["listing_id"]: r["component"] for r in labels.collect()} == expected


def test_components_of_long_chain(spark):
    ids = list(range(2000))
    random.Random(3).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    found = smallest_reachable(links)
    assert found.count() == 2000
    assert found.where("component <> 0").count() == 0


def test_date_runs(spark):
    import datetime as dt
    d = dt.date(2026, 1, 30)
    days = [(1, d), (1, d + dt.timedelta(1)), (1, d + dt.timedelta(2)), (1, d + dt.timedelta(5)),
            (2, d), (None, d)]
    df = spark.createDataFrame(days, "listing_id int, date date")
    got = {tuple(r) for r in date_runs(df).collect()}
    assert got == {(1, d, d + dt.timedelta(2), 3), (1, d + dt.timedelta(5), d + dt.timedelta(5), 1),
                   (2, d, d, 1), (None, d, d, 1)}


def test_list_text_parsing(spark):
    df = spark.createDataFrame(
        [('{TV,"Cable TV",Wifi,"Pets, allowed",,  Oven }',
          "['email', 'phone', '']", "Great stay! Très bien, 素晴らしい 123 ok-ok")],
        "a string, v string, c string")
    row = df.select(amenity_items("a").alias("a"), verification_items("v").alias("v"),
                    words("c").alias("w")).first()
    assert row["a"] == ["TV", "Cable TV", "Wifi", "Pets, allowed", "Oven"]
    assert row["v"] == ["email", "phone"]
    assert row["w"] == ["great", "stay", "très", "bien", "素晴らしい", "ok", "ok"]
    none = spark.createDataFrame([("None",)], "v string").select(verification_items("v")).first()[0]
    assert none == []


def test_same_name_pairs_match_brute_force(spark, scratch_dir):
    # One host owns many listings with one name; other rows vary case, blanks and NULLs.
    rows = [(i, 20000011, "Studio Centre") for i in range(1, 41)]
    rows += [(41, 20000011, " studio centre "), (42, 5, "Loft"), (43, 5, "LOFT"), (44, 6, "Loft"),
             (45, 5, None), (None, 5, "Loft"), (42, 5, "Loft")]
    df = spark.createDataFrame(rows, "id long, host_id long, name string")
    norm = {(i, h, n.strip().lower()) for i, h, n in rows if None not in (i, h, n)}
    expected = {(a, b, h, n) for a, h, n in norm for b, h2, n2 in norm
                if h == h2 and n == n2 and a < b}
    for rows_per_task in (50, 10**9):
        got = same_name_pairs(df, f"{scratch_dir}/{rows_per_task}", rows_per_task).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected)
        assert len(got) == len(expected)
