"""As-of lookup: what was last known before an event, from one sorted pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, key: str, time: str, fact: str) -> DataFrame:
    """Add to each event the latest of ``facts`` of its ``key`` from strictly before its ``time``.

    Both sides have the columns ``key`` and ``time``; the fact's other columns, and its time, come
    as the struct ``fact``, which is NULL if there is none before. ``facts`` should have one row
    per key and time. Both are sorted together once; no pairs of events and facts are formed.

    The pass covers distinct times only, so a key costs one task no more than its span of time,
    however many events it has; those are joined to their times afterwards.
    """
    values = F.struct(*facts.columns)
    times = events.select(key, time).distinct().select(
        key, time, F.lit(0).alias("kind"), F.lit(None).cast(facts.select(values).schema[0].dataType)
        .alias(fact))
    known = facts.select(key, time, F.lit(1).alias("kind"), values.alias(fact))
    # Events come before facts of the same time, so they do not see them.
    so_far = (Window.partitionBy(key).orderBy(time, "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    looked_up = (times.unionByName(known)
                 .withColumn(fact, F.last(fact, ignorenulls=True).over(so_far))
                 .where(F.col("kind") == 0).drop("kind"))
    return events.join(looked_up, [key, time], "left")
