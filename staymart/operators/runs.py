"""Runs of consecutive dates (gaps and islands).

A run is a maximal set of one key's dates where each date is the day after the previous one.
Consecutive dates share ``date - row_number`` inside their key, so runs come from one window
per key followed by an aggregate; no self-join and no pairs. The input must hold at most one
row per key and date (for example the folded nights of :mod:`staymart.operators.nights`), which
bounds each window partition by the key's date span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_runs(days: DataFrame, key: str = "listing_id", date: str = "date") -> DataFrame:
    """Runs of consecutive dates per key: key, start_date, end_date, nights."""
    order = Window.partitionBy(key).orderBy(date)
    island = F.date_sub(F.col(date), F.row_number().over(order).cast("int"))
    return (days.select(key, date).withColumn("island", island)
            .groupBy(key, "island")
            .agg(F.min(date).alias("start_date"), F.max(date).alias("end_date"))
            .select(key, "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("nights")))
