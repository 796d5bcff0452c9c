"""Approximate reports against exact answers, within their stated error bounds."""

from __future__ import annotations

import pytest

from staymart.plans import review_reports
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_distinct_reviewers_within_five_percent(spark, dataset):
    root = data_dir(dataset)
    exact = dict(duck(root).execute(review_reports.APPROX_DISTINCT_REVIEWERS_EXACT_SQL).fetchall())
    got = {r["city"]: r["reviewers"]
           for r in review_reports.approx_distinct_reviewers_by_city(spark, root).collect()}
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n, city
