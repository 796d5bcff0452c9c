"""The listing history over several scrapes of small built listings."""

from __future__ import annotations

from datetime import date

from staymart.plans.listing_history import enter_scrape, read_history

COLUMNS = ("id bigint, name string, host_id bigint, price string, minimum_nights int, "
           "cancellation_policy string, host_is_superhost string")
MAY, JUNE, JULY, AUGUST = (date(2026, month, 1) for month in (5, 6, 7, 8))


def scrape(spark, *listings):
    return spark.createDataFrame([(i, name, 1, price, None, "strict", "f")
                                  for i, name, price in listings], COLUMNS)


def versions(spark, history):
    return {(r["listing_id"], r["valid_from"], r["valid_to"], r["name"], r["price"])
            for r in read_history(spark, history).collect()}


def test_versions_close_when_a_listing_changes_or_leaves(spark, scratch_dir):
    history = f"{scratch_dir}/history"
    assert versions(spark, history) == set()
    enter_scrape(spark, history, scrape(spark, (1, "a", "$5.00"), (2, "b", None), (3, "c", "$7"),
                                        (3, None, "$9"), (None, "x", "$1")), MAY)
    enter_scrape(spark, history, scrape(spark, (1, "a", "$5.90"), (2, "b", "$4"), (4, "d", "$1")),
                 JUNE)
    expected = {(1, MAY, None, "a", 5), (2, MAY, JUNE, "b", None), (2, JUNE, None, "b", 4),
                (3, MAY, JUNE, "c", 9), (4, JUNE, None, "d", 1)}
    assert versions(spark, history) == expected

    # Entering the last scrape again, or an older one, changes nothing.
    enter_scrape(spark, history, scrape(spark, (1, "changed", "$5")), JUNE)
    enter_scrape(spark, history, scrape(spark, (9, "late", "$5")), MAY)
    assert versions(spark, history) == expected

    # A listing that comes back starts a new version; a scrape without rows closes them all.
    enter_scrape(spark, history, scrape(spark, (3, "c", "$9")), JULY)
    enter_scrape(spark, history, scrape(spark, (1, "a", "$5")).limit(0), AUGUST)
    found = versions(spark, history)
    assert {(3, MAY, JUNE, "c", 9), (3, JULY, AUGUST, "c", 9), (1, MAY, JULY, "a", 5)} <= found
    assert len(found) == 6 and all(valid_to for _, _, valid_to, _, _ in found)
