"""Spelling variants, exact search and hard negatives against plain versions.

All words and vectors are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymart.llm import exact_search, hard_negatives, spelling_variants, vector_blocks

VECTORS = "vec_id long, embedding array<float>, label int, length string"
RANDOM = random.Random(11)


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short
                                               for i in range(len(long)))


def plain_groups(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w)))
            for w, n in words.items()}


def test_spelling_groups_match_comparing_all_words(spark):
    counts = Counter({"harbour": 900, "harbor": 150, "harbors": 30, "arbors": 5, "h" * 4000: 6,
                      "h" * 3999 + "é": 40, "short": 99, "seldom": 4, "éééééé": 25, "ééééé": 25,
                      "ééééééé": 5, "aaaaaa": 7, "aaaaaaa": 7})
    for _ in range(300):
        counts["".join(RANDOM.choice("abé") for _ in range(RANDOM.randint(5, 8)))] += (
            RANDOM.choice([5, 6, 30, 200]))
    rows = [(w, "x") for w in counts.elements()] + [(None, "x")] * 9
    words = spark.createDataFrame(rows, "word string, id string")
    found = spelling_variants.spelling_groups(words)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_groups(counts)))
    assert spelling_variants.spelling_groups(words.where("false")).count() == 0


def test_letter_runs_keep_accented_capitals(spark):
    docs = spark.createDataFrame([(1, "Été, ÉTÉ x2y\n-"), (2, None), (3, ""), (4, "12")],
                                 "doc_id long, text string")
    found = spelling_variants.letter_runs(docs).collect()
    assert [tuple(r) for r in found] == [(1, "Été"), (1, "ÉtÉ"), (1, "x"), (1, "y")]


def odd_vectors(count: int, size: int = 6) -> list[tuple]:
    """Clusters with copies, ties, zero, long and very long vectors, and rows without a value."""
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(5, size))
    rows = []
    for i in range(count):
        vector = centres[i % 5] + rnd.normal(size=size) * rnd.choice([0, 0.05, 1])
        rows.append((i, (vector * rnd.choice([1, 1, 1, 20])).tolist(), i % 4, "x"))
    rows += [(count, [0.0] * size, 1, None), (count + 10, [1e6] + [1.0] * (size - 1), 1, None),
              (count + 1, None, 1, None), (None, [1.0] * size, 1, None),
             (count + 2, [None] + [1.0] * (size - 1), 1, None),
             (count + 3, [float("nan")] * size, 2, None), (count + 4, [float("inf")] * size, 2, None),
             (count + 5, [1.0] * size, None, None), (count + 6, [1.0, 2.0], 3, None),
             (count + 7, [2.0, 2.0], 3, None), (count + 8, [1e9] + [1.0] * (size - 1), 3, None),
             (count + 9, [3e38] * size, 3, None), rows[3], rows[3]]
    return rows


def plain_vectors(rows: list[tuple]) -> dict[int, tuple[list[int], int]]:
    found = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or vector is None or not all(x is not None and np.isfinite(x)
                                                       for x in vector):
            continue
        whole = [int(np.floor(np.float64(np.float32(x)) * 256)) for x in vector]
        if sum(x * x for x in whole) < 2 ** 62:
            found[vec_id] = (whole, label)
    return found


def ranked(vectors: dict, one: int) -> list[tuple[int, int]]:
    """All other vectors as ``score, id``, best first."""
    mine = vectors[one][0]
    scores = [(sum(a * b for a, b in zip(mine, other)), i) for i, (other, _) in vectors.items()
              if i != one and len(other) == len(mine)]
    return sorted(scores, key=lambda x: (-x[0], x[1]))


@pytest.fixture()
def small_blocks(monkeypatch):
    """Blocks so small that every search spans several."""
    monkeypatch.setattr(vector_blocks, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(exact_search, "FIRST_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)


def test_exact_search_matches_scoring_everything(spark, small_blocks):
    rows = odd_vectors(260)
    stored = vector_blocks.whole_vectors(spark.createDataFrame(rows, VECTORS), "vec_id",
                                         "embedding", 256)
    found = exact_search.top_products(stored, stored.where(F.col("id") % 3 == 0), 4)
    vectors = plain_vectors(rows)
    expected = {(q, rank + 1, i, score) for q in vectors if q % 3 == 0
                for rank, (score, i) in enumerate(ranked(vectors, q)[:4])}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)
    assert exact_search.top_products(stored.where("false"), stored.where("false")).count() == 0


def test_hard_negatives_match_scoring_everything(spark, small_blocks):
    rows = odd_vectors(260)
    stored = vector_blocks.whole_vectors(spark.createDataFrame(rows, VECTORS), "vec_id",
                                         "embedding", 256, "label")
    found = hard_negatives.hard_negatives(stored, stored.where(F.col("id") % 3 == 0))
    vectors = {i: v for i, v in plain_vectors(rows).items() if v[1] is not None}
    expected = set()
    for anchor in [i for i in vectors if i % 3 == 0]:
        others = ranked(vectors, anchor)
        same = [x for x in others if vectors[x[1]][1] == vectors[anchor][1]]
        for score, positive in same[:5]:
            fits = [x for x in others if vectors[x[1]][1] != vectors[anchor][1]
                    and 50 * score <= 100 * x[0] <= 95 * score]
            expected |= {(anchor, positive, rank + 1, i, score, s)
                         for rank, (s, i) in enumerate(fits[:3])}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)
    assert hard_negatives.hard_negatives(stored, stored.where("false")).count() == 0


def test_rows_outside_the_bounds_are_not_scored():
    """Anchors that lie close together share most of the work."""
    rnd = np.random.default_rng(5)
    anchors = rnd.integers(-90, 90, size=(1, 16)) + rnd.integers(0, 3, size=(50, 16))
    rows = rnd.integers(-90, 90, size=(2000, 16))
    lengths = np.sqrt((rows ** 2).sum(axis=1))
    reach = np.sqrt((anchors ** 2).sum(axis=1))
    scored = 0
    for one, look, scores in hard_negatives.scored_along_tree(
            anchors, reach, rows, lengths, lambda one, low, high: high >= 40_000):
        exact = rows @ anchors[one]
        assert set(np.flatnonzero(exact >= 40_000)) <= set(look)
        assert (scores == exact[look]).all()
        scored += len(look)
    assert scored < 0.5 * 50 * 2000
