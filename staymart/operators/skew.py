"""Inner equi-join sized by its output, splitting keys whose output is large.

The star schema's joins multiply rows: a key with ``n`` rows on one side and ``m`` on the
other yields ``n * m`` rows. Shuffle partitions sized from the inputs (as adaptive execution
does) then produce output partitions many times larger than planned, and a key holding a
large share of either side sends all of its output through one task.

:func:`skew_join` first counts rows per key on both sides (partial aggregates, one row per
key) and stores the keys whose output exceeds one task's share. Each of them is laid out as a
grid of ``across * down`` cells: left rows are dealt over ``across`` columns and copied to
every row of the grid, right rows are dealt over ``down`` rows and copied to every column, so
each pair of matching rows meets in exactly one cell. Rows are dealt by their number in a stored
copy of their side, so rows that are equal in every column are spread like any others. The grid
follows the two counts, which
keeps the copies few: one row against a million is split on the side of the million only.
Every other key is a grid of one cell, so a single join serves them all.

The counts also tell which keys both sides have. While these are few enough to be sent to every
executor, rows without a partner are dropped before the shuffle.

Both joins merge sorted sides, which puts all matches of a left row one after another. A long text
on the left is thus repeated in adjacent rows, which column files store in little space.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.sources.storage import cut_lineage, read_table

# Output rows one join task should produce.
ROWS_PER_TASK = 500_000
# Tasks that one join is dealt over at most; a larger output gives each an equal, larger share.
MOST_TASKS = 50_000
# Keys that are sent to every executor at most: a few MB, however large the tables are.
MOST_SENT = 100_000
# Column of a table that holds a number of rows for each key instead of the rows.
COUNTED = "_counted_rows"


def rows_per_key(tables: Sequence[DataFrame], key: str, name: str) -> DataFrame:
    """Rows that the inner join of ``tables`` has per key, as ``name``, without joining them.

    The tables are counted one by one, and the counts of each key multiplied. Counts that
    :func:`joined_rows` gives can stand for a table.
    """
    counts = [df.where(F.col(key).isNotNull()).groupBy(key)
              .agg((F.sum(COUNTED) if COUNTED in df.columns else F.count(F.lit(1))).alias(f"_{i}"))
              for i, df in enumerate(tables)]
    rows = reduce(mul, [F.col(f"_{i}") for i in range(len(counts))])
    return reduce(lambda a, b: a.join(b, key), counts).select(key, rows.alias(name))


def key_fanout(left: Sequence[DataFrame], right: Sequence[DataFrame], key: str) -> DataFrame:
    """Per key present on both sides: its rows on either side and output rows of the join.

    Each side is given as the tables whose join it is.
    """
    return (rows_per_key(left, key, "left_rows").join(rows_per_key(right, key, "right_rows"), key)
            .withColumn("output", F.col("left_rows") * F.col("right_rows")))


def joined_rows(spark: SparkSession, key: str, work: str) -> DataFrame:
    """Rows per key that :func:`skew_join` gave when it had ``work`` as its folder.

    They spare a later join of its output the counting.
    """
    return read_table(spark, f"{work}/key_fanout").select(key, F.col("output").alias(COUNTED))


def _grid(share: int) -> tuple[Column, Column]:
    """Columns and rows of a key's grid, such that no cell is due more than ``share`` rows."""
    left, right = F.col("left_rows"), F.col("right_rows")
    cells = F.ceil(F.col("output") / share)
    across = F.least(left, F.greatest(F.lit(1), F.ceil(F.sqrt(cells * left / right))))
    return across.cast("int"), F.least(right, F.ceil(cells / across)).cast("int")


def skew_join(left: DataFrame, right: DataFrame, key: str, work: str,
              rows_per_task: int = ROWS_PER_TASK,
              right_tables: Sequence[DataFrame] = (), left_stored: bool = False,
              left_tables: Sequence[DataFrame] = (), right_stored: bool = False) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key``, partitioned by its output size.

    ``work`` is a folder for the per-key counts, and for both sides if a key has to be split. If a
    side is itself an inner join on ``key``, name its tables as ``left_tables`` or ``right_tables``,
    so that it need not run just to be counted. With ``left_stored`` or ``right_stored``, that side
    only selects columns of a stored table and is not stored again. Both sides must share no column
    other than ``key``, and give the same rows each time they are read.
    """
    spark = left.sparkSession
    fanout = cut_lineage(spark, key_fanout(left_tables or [left], right_tables or [right], key),
                         f"{work}/key_fanout")
    total, largest, keys = fanout.agg(F.coalesce(F.sum("output"), F.lit(0)),
                                      F.coalesce(F.max("output"), F.lit(0)),
                                      F.count(F.lit(1))).first()
    share = max(rows_per_task, math.ceil(total / MOST_TASKS))
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(total / share))
    if keys <= MOST_SENT:
        matched = F.broadcast(fanout.select(key))
        left, right = (df.join(matched, key, "left_semi").select(df.columns)
                       for df in (left, right))
    if largest <= share:
        return left.repartition(parts, key).join(right.repartition(parts, key).hint("merge"), key)

    across, down = _grid(share)
    hot = fanout.where(F.col("output") > share)
    # Each of these keys has more than a share of the output, so there are under MOST_TASKS of them.
    grids = F.broadcast(hot.select(key, across.alias("_across"), down.alias("_down")))

    def cells(df: DataFrame, name: str, dealt: str, copied: str, kept: bool) -> DataFrame:
        """Rows of one side in the cells where they are needed."""
        # Numbers of stored rows stay the same when a lost task runs again.
        rows = df.where(F.col(key).isNotNull())
        stored = rows if kept else cut_lineage(spark, rows, f"{work}/{name}")
        numbered = stored.withColumn("_number", F.monotonically_increasing_id())
        place = F.pmod("_number", F.coalesce(f"_{dealt}", F.lit(1))).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(f"_{copied}", F.lit(1)) - 1)
        return (numbered.join(grids, key, "left")
                .select(*df.columns, place.alias(f"_{dealt}"),
                        F.explode(copies).alias(f"_{copied}"))
                .repartition(parts, key, "_across", "_down"))

    return (cells(left, "left", "across", "down", left_stored)
            .join(cells(right, "right", "down", "across", right_stored).hint("merge"),
                  [key, "_across", "_down"])
            .drop("_across", "_down"))
