"""Where jobs keep what they write: published tables, streaming checkpoints and lineage cuts.

Every location lives under one shared folder taken from the session. A cluster names it in
``spark.checkpoint.dir``, so an executor lost mid-job can always be replaced by another one that
sees the same files. Only a session that runs in one process may leave it unset; the SQL warehouse
directory serves it instead.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|\Z)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def dataset_tag(root: str) -> str:
    """A short, stable folder name for one input location: its base name plus a path digest.

    Jobs that write tables or keep streaming state do so per input location, so runs over
    different inputs never share checkpoints, while a rerun over the same input resumes.
    """
    base = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(root.rstrip("/")) or "root")
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def job_folder(spark: SparkSession, root: str, job: str) -> str:
    """Folder owned by one job over one input location."""
    return f"{shared_root(spark)}/staymart/{dataset_tag(root)}/{job}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Replace the table at ``path`` in full (overwrite, never append)."""
    df.write.format(fmt).options(**options).mode("overwrite").save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table` back from storage."""
    return spark.read.format(fmt).load(path)


def write_catalog_table(df: DataFrame, name: str, path: str, fmt: str, **options) -> DataFrame:
    """Replace the catalog table ``name`` in full, with its files at ``path``; read it back."""
    df.write.format(fmt).options(**options, path=path).mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def cut_lineage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as a table in shared storage and continue from the stored copy.

    Used between iterations of iterative jobs so a lost executor recomputes from the last
    stored step instead of replaying the whole plan.
    """
    write_table(df, path)
    return read_table(spark, path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` under ``schema``, or no rows when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


VERSIONS_SCHEMA = "version int, path string, merged_files array<string>"


def _versions(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, f"{table}/versions", VERSIONS_SCHEMA)


def latest_version(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Newest complete version of a versioned table and its folder (0 and None if none).

    A versioned table is a folder of complete versions ``<table>/v<N>`` plus a small log
    ``<table>/versions``. A version is listed only after it is fully written, so readers see
    either the old or the new version, never a partial one, and a failed update leaves the
    previous version current.
    """
    latest = (_versions(spark, table).orderBy(F.col("version").desc()).limit(1).collect())
    return (latest[0]["version"], latest[0]["path"]) if latest else (0, None)


def record_version(spark: SparkSession, table: str, version: int, path: str,
                   merged_files: list[str] | None = None) -> None:
    """List a fully written version as the newest one, with the log files that it merged."""
    row = (version, path, merged_files or [])
    spark.createDataFrame([row], VERSIONS_SCHEMA).write.mode("append").parquet(
        f"{table}/versions")


def unmerged_rows(spark: SparkSession, table: str, log: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows of ``log`` that no version of ``table`` has merged, and the names of their files.

    ``log`` is a table of files that are added and never changed. Each version lists the files
    it merged together with itself, so every file counts exactly once, whatever the clocks
    say and wherever an earlier run stopped. Only the new files are read.
    """
    names = {path.rsplit("/", 1)[-1] for path in log.inputFiles()}
    merged = _versions(spark, table).select(F.explode("merged_files").alias("name"))
    fresh = sorted(names - {row["name"] for row in merged.toLocalIterator()})
    if len(fresh) == len(names):
        return log, fresh
    return log.where(F.col("_metadata.file_name").isin(fresh)), fresh
