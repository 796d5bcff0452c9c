"""Shared fixtures: one local Spark session, the test data folders and DuckDB comparisons."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("calendar", "listings", "listings_details", "neighbourhoods", "reviews",
          "reviews_details", "file_arrivals", "earlier_calendar", "earlier_listings", "earlier_listings_details")


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="staymart-tests-")
    builder = (SparkSession.builder.master("local[4]")
               .appName("staymart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A new folder for one test's inputs, so no test reuses another's state."""
    return tempfile.mkdtemp(prefix="staymart-case-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables under ``root`` registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset (floats to 6 places)."""
    got = as_multiset(spark_df.collect())
    want = as_multiset(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    assert got == want


def assert_same_multiset_in_duckdb(spark_df, con, sql: str, folder: str) -> None:
    """The Spark result equals the SQL result as a multiset, compared inside DuckDB.

    For results too large to collect: the Spark rows are written to Parquet under
    ``folder`` and both differences (EXCEPT ALL) must be empty.
    """
    spark_df.write.mode("overwrite").parquet(folder)
    got = f"SELECT * FROM read_parquet('{folder}/*.parquet')"
    sizes = con.execute(f"SELECT (SELECT count(*) FROM ({got})), "
                        f"(SELECT count(*) FROM ({sql}))").fetchone()
    assert sizes[0] == sizes[1], f"{sizes[0]} rows from Spark, {sizes[1]} from SQL"
    extra = con.execute(f"SELECT count(*) FROM (({got}) EXCEPT ALL ({sql}))").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM (({sql}) EXCEPT ALL ({got}))").fetchone()[0]
    assert (extra, missing) == (0, 0)
