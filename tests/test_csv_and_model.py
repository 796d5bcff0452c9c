"""CSV dialects on awkward records, the CSV round trip, and the price model's accuracy."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from staymart.plans.price_model import nightly_price_model
from staymart.sources import schemas
from staymart.sources.extracts import read_csv, write_csv
from tests.conftest import data_dir


def test_dialects_on_awkward_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "awkward.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('k,txt,n\n1,"one\ntwo",5\n2,"say ""hi"", ok",6\n20181206172549,x,7\n'
                '4,"",N/A\n5,y\n6,z,8,extra\n')
    schema = "k int, txt string, n int"
    lines = sorted(read_csv(spark, path, schema, dialect="lines").collect(), key=str)
    rfc = sorted(read_csv(spark, path, schema, dialect="rfc4180").collect(), key=str)
    assert (1, "one", None) in [tuple(r) for r in lines]
    assert (1, "one\ntwo", 5) in [tuple(r) for r in rfc]
    assert (2, 'say "hi", ok', 6) in [tuple(r) for r in rfc]
    for rows in (lines, rfc):
        got = [tuple(r) for r in rows]
        assert (None, "x", 7) in got and (4, None, None) in got
        assert (5, "y", None) in got and (6, "z", 8) in got


def test_rfc4180_round_trip_keeps_every_row(spark, scratch_dir):
    # Made-up review rows with quotes, commas, newlines, blanks and NULLs.
    rows = [(1, 10, dt.date(2025, 1, 1), 5, ' Ana ', 'Said "wow",\nthen left. '),
            (1, 11, None, 6, None, None), (None, 12, dt.date(2025, 1, 2), 7, "Bo", ""),
            (2, 13, dt.date(2025, 1, 3), 8, "Cy", "plain")]
    df = spark.createDataFrame(rows, schemas.REVIEWS_DETAILS).repartition(3)
    folder = os.path.join(scratch_dir, "reviews_details.csv")
    write_csv(df, folder)
    back = read_csv(spark, folder, schemas.REVIEWS_DETAILS, dialect="rfc4180")
    expected = [r[:5] + (None if r[5] == "" else r[5],) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_price_model_beats_mean_on_held_out_listings(spark):
    scored = nightly_price_model(spark, data_dir("sf0.1"))
    train_mean = scored.where("split = 'train'").agg(F.avg("observed_price")).first()[0]
    held = scored.where("split = 'holdout'")
    errors = held.agg(F.avg(F.abs(F.col("suggested_price") - F.col("observed_price"))).alias("m"),
                      F.avg(F.abs(F.lit(train_mean) - F.col("observed_price"))).alias("b"),
                      F.count(F.lit(1)).alias("n")).first()
    assert errors["n"] >= 50
    assert errors["m"] < errors["b"]
    assert scored.where(F.col("suggested_price").isNull()).count() == 0
