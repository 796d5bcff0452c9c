"""The vector index, the review index and the daily summaries against exact answers."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.plans import market_pulse, review_search, similar_items
from staymart.sources.storage import job_folder
from tests.conftest import data_dir


def cosines(rows: list[tuple]) -> dict[int, dict[int, float]]:
    """Cosine of every two usable vectors of equal length."""
    unit = {}
    for vec_id, vector in rows:
        if vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            values = np.array(vector, np.float64)
            unit[vec_id] = values / np.abs(values).max()
            unit[vec_id] /= np.linalg.norm(unit[vec_id])
    return {a: {b: float(v @ w) for b, w in unit.items() if a != b and len(v) == len(w)}
            for a, v in unit.items()}


def assert_close_neighbours(found: list, exact: dict[int, dict[int, float]], share: float) -> None:
    per_item: dict[int, list] = {}
    for row in found:
        per_item.setdefault(row[0], []).append(row)
    good = total = 0
    for item, others in exact.items():
        rows = sorted(per_item.pop(item, []), key=lambda r: r[1])
        count = min(10, len(others))
        assert [r[1] for r in rows] == list(range(1, count + 1))
        assert len({r[2] for r in rows}) == count
        last = sorted(others.values(), reverse=True)[count - 1] if count else 0
        for row, after in zip(rows, [*rows[1:], None]):
            assert row[3] == pytest.approx(others[row[2]], abs=1e-9)
            assert after is None or (-row[3], row[2]) < (-after[3], after[2])
            good += row[3] >= last - 1e-6
            total += 1
    assert not per_item and good >= share * total


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_similar_items_finds_nearly_all_exact_neighbours(spark, dataset):
    root = data_dir(dataset)
    found = [tuple(r) for r in similar_items.similar_items(spark, root).collect()]
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert_close_neighbours(found, cosines(rows), 0.9)
    report = spark.read.parquet(f"{job_folder(spark, root, 'similar_items')}/report").first()
    assert report["share"] >= 0.9


def test_vector_index_handles_odd_and_hot_vectors(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(similar_items, "BLOCK", 64)
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(6, 5))
    # A third of all vectors are copies of one.
    rows = [(i, (centres[0] if i % 3 == 0 else centres[i % 6] + rnd.normal(size=5) * 0.2).tolist())
            for i in range(500)]
    rows += [(900, None), (901, [0.0] * 5), (902, [None] + [1.0] * 4), (903, [float("nan")] * 5),
             (904, [1.0, 2.0]), (905, [2.0, 1.0]), (906, [3.0]), (907, []), (908, [1e-300] * 5),
             (909, [1e300] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    similar_items.build_index(table, scratch_dir)
    found = similar_items.search_index(spark, scratch_dir).collect()
    in_order = [(r["id"], r["rank"], r["neighbour_id"], r["similarity"]) for r in found]
    assert_close_neighbours(in_order, cosines(rows), 0.9)
    # A later search from the stored index, for a vector that is not in it.
    asked = similar_items.unit_vectors(spark.createDataFrame(
        [(-1, centres[4].tolist())], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    near = similar_items.search_index(spark, scratch_dir, asked).collect()
    assert len(near) == 10 and all(r["neighbour_id"] % 6 == 4 for r in near)


def test_a_vector_is_sent_to_blocks_and_not_to_each_cell(spark, monkeypatch):
    received = []
    monkeypatch.setattr(similar_items, "own_columns", lambda df: received.append(df) or df.select(
        *[F.col(name).alias(name) for name in df.columns]))
    items = spark.range(2_000).selectExpr(
        "id", "2 AS size", "array(cos(id), sin(id)) AS vector", "int(id % 50) AS cell",
        "int(id % 50) AS home")
    queries = items.withColumn("cells", F.sequence(F.lit(0), F.lit(49))).drop("cell", "home")
    near = similar_items.nearest_in_cells(queries, items)
    # All fifty cells fit one block, so neither side needs a second copy of a vector.
    assert received[0].count() == 2_000
    assert received[0].select("place", "part").distinct().count() == 1
    angles = np.arange(2_000)
    for row in near.where("id % 500 = 0 AND rank = 1").collect():
        others = np.cos(np.delete(angles, row["id"]) - row["id"])
        assert row["similarity"] == pytest.approx(others.max(), abs=1e-9)


def test_vector_index_of_nothing(spark, scratch_dir):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    similar_items.build_index(empty, scratch_dir)
    assert similar_items.search_index(spark, scratch_dir).count() == 0


def test_review_index_answers_further_phrases(spark, scratch_dir):
    # Made-up comments.
    rows = [(1, "Quiet, QUIET room"), (2, "quiet"), (2, None), (3, "noisy\nstreet"), (4, "..."),
            (5, None), (6, "Élégant café")]
    review_search.build_index(spark.createDataFrame(rows, "id long, comments string"), scratch_dir)
    found = review_search.search(spark, scratch_dir, ["quiet", "ÉLÉGANT quiet", "absent", "", "x'y"])
    got = {(r["phrase"], r["rank"]): r["review_id"] for r in found.collect()}
    assert got == {("quiet", 1): 2, ("quiet", 2): 1, ("ÉLÉGANT quiet", 1): 6,
                   ("ÉLÉGANT quiet", 2): 2, ("ÉLÉGANT quiet", 3): 1}


def test_review_index_bounds_the_postings_of_a_task(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(review_search, "POSTINGS_PER_TASK", 100)
    # Made-up comments: every review has two words of its own, one of them twice, and a common one.
    reviews = spark.range(2000).selectExpr(
        "id", "translate(concat_ws(' ', 'a', id || 'x', id || 'y', id || 'x'), '0123456789', "
              "'bcdefghijk') AS comments")
    review_search.build_index(reviews, scratch_dir)
    postings = spark.read.parquet(f"{scratch_dir}/postings")
    assert sorted(tuple(r) for r in postings.groupBy("times").count().collect()) == [(1, 4000),
                                                                                     (2, 2000)]
    files = postings.groupBy("_metadata.file_name").count()
    assert files.agg({"count": "max"}).first()[0] <= 300


def test_daily_summaries_answer_any_range_and_grow_by_day(spark, scratch_dir):
    rnd = random.Random(9)
    start = dt.date(2025, 1, 1)
    reviews = [(rnd.randint(1, 4000), start + dt.timedelta(days=rnd.randint(0, 500)))
               for _ in range(12_000)] + [(7, None)]
    nights = [(i, start + dt.timedelta(days=rnd.randint(0, 60)), "f",
               rnd.choice([f"${rnd.randint(20, 900)}.00", "N/A", None])) for i in range(9000)]
    guests = market_pulse.daily_guests(spark.createDataFrame(reviews, "reviewer_id long, date date"))
    prices = market_pulse.daily_prices(spark.createDataFrame(
        nights, "listing_id long, date date, available string, price string"))
    table = os.path.join(scratch_dir, "days")
    early = guests.where("date < '2025-06-01'")
    market_pulse.add_days(early, table)
    before = set(os.listdir(table))
    days = market_pulse.add_days(guests.unionByName(prices), table)
    assert before <= set(os.listdir(table))
    assert days.groupBy("date", "measure").count().where("count > 1").isEmpty()

    for first, last in (("2025-01-01", "2026-12-31"), ("2025-03-05", "2025-04-20")):
        exact = len({g for g, day in reviews if day and first <= str(day) <= last})
        estimate = market_pulse.over_range(days, "guests", first, last).first()["estimate"]
        assert estimate == pytest.approx(exact, rel=0.05)
    inside = sorted(int(p[1:-3]) for _, day, _, p in nights if p and p != "N/A"
                    and "2025-01-10" <= str(day) <= "2025-02-06")
    dates = spark.createDataFrame([(dt.date(2025, 2, 6),), (dt.date(2030, 1, 1),)], "date date")
    rolled = market_pulse.rolling(days, dates, "prices", 28).collect()
    assert len(rolled) == 1
    assert sum(p <= rolled[0]["estimate"] for p in inside) >= 0.49 * len(inside)
    assert sum(p >= rolled[0]["estimate"] for p in inside) >= 0.49 * len(inside)
    year = market_pulse.rolling(days, dates, "guests", 365).first()["estimate"]
    assert year == market_pulse.over_range(days, "guests", "2024-02-08", "2025-02-06").first()[0]
