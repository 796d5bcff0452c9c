"""Guest moves and influence against a plain version that solves the equations directly."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from staymart.plans.guest_flow import guest_flow_influence
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, dataset):
    root = data_dir(dataset)
    rows = spark.read.parquet(f"{root}/reviews_details.parquet").select(
        "reviewer_id", "date", "listing_id").dropna().distinct().collect()
    visits = sorted(tuple(r) for r in rows)
    moves = Counter((a[2], b[2]) for a, b in zip(visits, visits[1:])
                    if a[0] == b[0] and a[2] != b[2])
    listings = sorted({v[2] for v in visits})
    place = {listing: i for i, listing in enumerate(listings)}
    flow = np.zeros((len(listings), len(listings)))
    for (origin, target), count in moves.items():
        flow[place[target], place[origin]] = count
    out, coming = flow.sum(axis=0), flow.sum(axis=1)
    shares = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(listings))
    exact = np.linalg.solve(np.eye(len(listings)) - 0.85 * shares,
                            np.full(len(listings), 0.15 / len(listings)))
    found = {r["listing_id"]: r for r in guest_flow_influence(spark, root).collect()}
    assert sorted(found) == listings
    for listing, i in place.items():
        row = found[listing]
        assert (row["moves_in"], row["moves_out"]) == (coming[i], out[i])
        assert row["influence"] == pytest.approx(exact[i], rel=1e-5)
