"""Properties linked across scrapes without their ids, and the one-to-one choice of links."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from staymart.plans.relisted import ATTRIBUTES, linked, one_to_one, relisted_properties
from staymart.sources.extracts import read_extract
from staymart.sources.storage import job_folder, read_table
from tests.conftest import data_dir


def test_known_listings_are_linked_to_themselves(spark):
    root = data_dir("sf0.1")
    links = relisted_properties(spark, root).collect()
    earlier, later = ({r["id"] for r in read_extract(spark, root, name).select("id").collect()}
                      for name in ("earlier_listings_details", "listings_details"))
    both = (earlier & later) - {None}
    assert len(both) >= 100
    right = [r for r in links if r["earlier_id"] == r["listing_id"]]
    known = [r for r in links if r["earlier_id"] in both and r["listing_id"] in both]
    assert len(right) >= 0.95 * len(both) and len(right) >= 0.95 * len(known)
    assert all(0.5 <= r["probability"] <= 1 for r in links)
    assert len({r["earlier_id"] for r in links}) == len({r["listing_id"] for r in links}) == len(links)
    weights = read_table(spark, f"{job_folder(spark, root, 'relisted_properties')}/weights").collect()
    assert {r["attribute"] for r in weights} == set(ATTRIBUTES)
    assert all(r["agreement"] > 0 > r["disagreement"] for r in weights)


def test_renumbered_listings_are_found_again(spark, scratch_dir):
    later = read_extract(spark, data_dir("sf0.1"), "listings_details")
    renumbered = later.withColumn("id", -F.col("id")).drop("listing_url")
    links = linked(renumbered, later, scratch_dir).collect()
    right = sum(r["earlier_id"] == -r["listing_id"] for r in links)
    assert right >= 0.98 * later.select("id").dropna().distinct().count()
    assert right >= 0.99 * len(links)
    assert linked(later.where("false"), later, scratch_dir).count() == 0


def test_one_to_one_keeps_the_likely_pairs_first(spark):
    rnd = random.Random(4)
    pairs = {(rnd.randint(0, 25), rnd.randint(0, 25)): None for _ in range(200)}
    scored = [(a, b, float(i)) for i, (a, b) in enumerate(pairs)]
    expected, used = set(), (set(), set())
    for a, b, odds in sorted(scored, key=lambda r: -r[2]):
        if a not in used[0] and b not in used[1]:
            used[0].add(a)
            used[1].add(b)
            expected.add((a, b, odds))
    table = spark.createDataFrame(scored, "a long, b long, odds double")
    assert {tuple(r) for r in one_to_one(table).collect()} == expected
    # All equally likely: still one partner each, and nobody is left without need.
    same = one_to_one(table.withColumn("odds", F.lit(1.0))).collect()
    assert len({r["a"] for r in same}) == len({r["b"] for r in same}) == len(same)
    free = [(a, b) for a, b, _ in scored
            if a not in {r["a"] for r in same} and b not in {r["b"] for r in same}]
    assert not free
