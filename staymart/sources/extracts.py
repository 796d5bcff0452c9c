"""Reading the raw extracts under their declared layouts, and writing CSV extracts.

An extract named ``calendar`` lives at ``<root>/calendar.parquet`` or ``<root>/calendar.csv``
(a file or a folder of part files). The declared layout is applied on read; nothing is
inferred, so a run never depends on sampling the data and the scan prunes columns and pushes
filters down.

CSV comes in two dialects:

``lines``
    one record per physical line, no quote escaping: what a plain headered reader does. A
    quoted newline splits a record and a doubled quote does not escape.
``rfc4180``
    quoted fields may hold commas, doubled quotes and newlines. Records can span lines, so a
    single file cannot be split between tasks; write and read such extracts as folders of
    many part files to keep the scan parallel.
``unbroken``
    quoted as in ``rfc4180``, but no field holds a newline, so that one large file is split
    between tasks. This is how extracts without free text are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.sources import schemas

DIALECTS = {
    "lines": {},
    "rfc4180": {"multiLine": "true", "quote": '"', "escape": '"'},
    "unbroken": {"quote": '"', "escape": '"'},
}
# Extracts of ids, dates, flags and prices only.
WITHOUT_FREE_TEXT = ("calendar", "reviews")


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",",
             dialect: str = "rfc4180") -> DataFrame:
    """Read headered delimited text under a declared layout.

    Fields bind by position; a value that does not parse as its declared type becomes NULL
    and the row is kept; short rows are padded with NULL and extra fields are dropped.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"unknown CSV dialect {dialect!r}; use one of {sorted(DIALECTS)}")
    reader = (spark.read.schema(schema)
              .option("header", "true")
              .option("sep", sep)
              .option("mode", "PERMISSIVE")
              .option("enforceSchema", "true")
              .options(**DIALECTS[dialect]))
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", dialect: str = "rfc4180") -> None:
    """Write ``df`` as a folder of headered CSV part files, replacing what was there.

    With ``rfc4180`` every text field is quoted, inner quotes are doubled and newlines are
    kept; NULL is written as an empty field. Leading and trailing blanks are preserved.
    """
    writer = (df.write.mode("overwrite")
              .option("header", "true")
              .option("sep", sep)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if dialect == "rfc4180":
        writer = (writer.option("quote", '"').option("escape", '"')
                  .option("quoteAll", "true").option("nullValue", None)
                  .option("emptyValue", ""))
    writer.csv(path)


def read_extract(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                 dialect: str | None = None) -> DataFrame:
    """Load one raw extract with its declared column order and types.

    ``fmt`` is ``parquet`` (columns matched by name, then put in declared order) or ``csv``
    (columns bound by position under ``dialect``, by default ``unbroken`` for extracts
    without free text and ``rfc4180`` for the others).
    """
    ddl = schemas.SOURCES[name]
    if fmt == "csv":
        usual = "unbroken" if name in WITHOUT_FREE_TEXT else "rfc4180"
        return read_csv(spark, f"{root}/{name}.csv", ddl, dialect=dialect or usual)
    if fmt != "parquet":
        raise ValueError(f"unsupported extract format {fmt!r}")
    return spark.read.schema(ddl).parquet(f"{root}/{name}.parquet")
