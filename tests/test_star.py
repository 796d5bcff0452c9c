"""The star schema on hand-built listings covering join loss, fan-out and NULL ids."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from staymart.plans import quality
from tests.builders import write_extracts

D = dt.date(2026, 3, 1)


def night(listing, day, price="$59.00", available="t"):
    return {"listing_id": listing, "date": D + dt.timedelta(days=day), "available": available,
            "price": price}


def summary(listing, reviews=5):
    return {"id": listing, "name": f"Flat {listing}", "host_id": 900, "minimum_nights": 2,
            "number_of_reviews": reviews, "availability_365": 100, "latitude": 1.0,
            "longitude": 2.0, "neighbourhood": "Harbour", "room_type": "Entire home/apt",
            "price": 80, "calculated_host_listings_count": 2}


def detail(listing, summary_text="quiet"):
    return {"id": listing, "host_id": 900, "host_name": "Ana", "summary": summary_text,
            "city": "Porto", "room_type": "Entire home/apt", "price": "$80.00",
            "weekly_price": "$500.00", "property_type": "Apartment", "accommodates": 2,
            "review_scores_rating": 90.0, "amenities": "{TV,Wifi}", "requires_license": "f",
            "listing_url": f"https://listing.example/{listing}"}


def review(listing, review_id):
    return {"listing_id": listing, "id": review_id, "date": D, "reviewer_id": 7000 + review_id,
            "reviewer_name": "Guest", "comments": f"Stay {review_id} was fine."}


# Listing 1: ordinary, reviewed twice (review ids 2 and 101).
# Listing 2: no reviews, but review id 2 shares its number.
# Listing 3: two conflicting details rows.   Listing 4: two conflicting summary rows.
# Listing 5: no details.   Listing 6: no calendar.   NULL: an unreadable id everywhere.
TABLES = {
    "calendar": [night(1, 0), night(1, 1), night(1, 2), night(2, 0), night(2, 1), night(3, 0),
                 night(4, 0), night(5, 0), night(None, 0),
                 night(1, 0, price="$59.99")],
    "listings": [summary(1), summary(2), summary(3), summary(4, reviews=5),
                 summary(4, reviews=6), summary(5), summary(6), summary(None),
                 summary(1)],
    "listings_details": [detail(1), detail(2), detail(3, "quiet"), detail(3, "sunny"), detail(4),
                         detail(6), detail(None), detail(1)],
    "reviews_details": [review(1, 2), review(1, 101), review(3, 3), review(4, 4), review(5, 5),
                        review(6, 6), review(None, 102), review(1, 2)],
}


def test_conflicts_tell_null_from_text_and_empty_extracts_pass(spark, tmp_path):
    root = write_extracts(spark, str(tmp_path / "extracts"), {
        "listings": [{"id": 1, "name": "NULL"}, {"id": 2, "name": "a | b"}, {"id": 3, "name": "x"}],
        "listings_details": [{"id": 1}, {"id": 2, "name": "a"}, {"id": 2, "name": "b"},
                             {"id": 3, "name": "x"}]})
    found = quality.listing_attribute_conflicts(spark, root).where("attribute = 'name'")
    assert sorted(map(tuple, found.collect())) == [(1, "name", "NULL", "NULL"),
                                                   (2, "name", "a | b", "a | b")]
    counts = {r["table_name"]: (r["kept"], r["quarantined"])
              for r in quality.quarantine_invalid_rows(spark, root).collect()}
    assert counts["calendar"] == (0, 0) and counts["listings"] == (3, 0)
    assert quality.quarantined_rows(spark, root, "listings").count() == 0
