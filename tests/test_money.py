"""Money parsing on edge cases, in Spark and in the DuckDB reference expressions."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from staymart.functions.money import exact_money, exact_money_sql, whole_money, whole_money_sql

# (text, whole units, exact amount)
CASES = [
    ("$59.00", 59, Decimal("59.00")),
    ("$59.99", 59, Decimal("59.99")),
    ("59", 59, Decimal("59.00")),
    ("$1,200.00", None, Decimal("1200.00")),
    ("-$5.50", -5, Decimal("-5.50")),
    (" $7.00 ", 7, Decimal("7.00")),
    ("", None, None),
    ("N/A", None, None),
    ("$.50", 0, Decimal("0.50")),
    ("$5.", 5, Decimal("5.00")),
    ("1e3", None, Decimal("1000.00")),
    ("$3000000000.00", None, Decimal("3000000000.00")),
    ("+4", 4, Decimal("4.00")),
    ("$1.005", 1, Decimal("1.01")),
    ("$", None, None),
    ("€59.00", None, None),
    ("USD 40", None, None),
    ("$59.5", 59, Decimal("59.50")),
    ("$99999999999.99", None, None),
    ("-0.5", 0, Decimal("-0.50")),
    ("59\n", None, None),
    (None, None, None),
]


def test_spark_parsers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t string")
    got = df.select("t", whole_money("t").alias("w"), exact_money("t").alias("e")).collect()
    assert [(r["t"], r["w"], r["e"]) for r in got] == CASES


@pytest.mark.parametrize("text, whole, exact", CASES)
def test_reference_expressions_agree(text, whole, exact):
    con = duckdb.connect()
    con.execute("CREATE TABLE v (x VARCHAR)")
    con.execute("INSERT INTO v VALUES (?)", [text])
    w, e = con.execute(f"SELECT {whole_money_sql('x')}, {exact_money_sql('x')} FROM v").fetchone()
    assert (w, e) == (whole, exact)


def test_parse_never_raises_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("$59.00",), ("junk",), ("$1,2",)], "t string")
    assert df.select(F.sum(whole_money("t"))).first()[0] == 59
