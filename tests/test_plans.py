"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from staymart.plans import cleaning, listing_reports, review_reports
from tests.conftest import data_dir


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_spot_check_filter_reaches_the_scan(spark, capsys):
    plan = plan_text(cleaning.listing_nightly_prices(spark, data_dir("sf0.01")), capsys)
    assert re.search(r"PushedFilters: \[.*EqualTo\(listing_id,10000017\)", plan)


def test_neighbourhood_rank_windows_over_price_histogram(spark, capsys):
    plan = plan_text(listing_reports.listing_price_rank_in_neighbourhood(
        spark, data_dir("sf0.01")), capsys)
    windows = re.findall(r"\(\d+\) Window\nInput[^\n]*\nArguments: ([^\n]*)", plan)
    assert windows and all("sum(n" in w for w in windows)


def test_share_totals_are_scalar_subqueries(spark, capsys):
    plan = plan_text(listing_reports.amenity_frequency(spark, data_dir("sf0.01")), capsys)
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pairs_of_listings_are_not_shuffled_again_for_their_sizes(spark, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = plan_text(review_reports.guests_also_stayed(spark, data_dir("sf0.01")), capsys)
    finally:
        spark.conf.set(threshold, before)
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*), \d+\)", plan)]
    assert len(keys) == 4 and not {"a", "b"} & set(keys)


def test_recommended_settings_are_valid_for_a_session():
    from staymart import settings
    conf = settings.recommended(shuffle_partitions=64)
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert all(key.startswith("spark.") for key in conf)
