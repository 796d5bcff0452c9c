"""Small extract tables built by the tests: every column NULL unless a test sets it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staymart.sources import schemas


def rows_of(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    ddl = schemas.SOURCES[name]
    columns = schemas.column_names(ddl)
    unknown = {k for r in rows for k in r} - set(columns)
    assert not unknown, f"unknown columns for {name}: {unknown}"
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ddl)


def write_extracts(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<root>/<name>.parquet``; missing extracts are written empty."""
    for name in schemas.EXTRACTS:
        df = rows_of(spark, name, tables.get(name, []))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root
