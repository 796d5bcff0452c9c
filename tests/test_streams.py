"""Streams and merges over deliveries that arrive in several files, with restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from staymart.streaming import calendar_upsert, review_store, reviews

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 2, 6, 0, tzinfo=UTC)

NOTICE_TYPES = pa.schema([("event_id", pa.int64()), ("bucket", pa.string()), ("name", pa.string()),
                          ("size_bytes", pa.int64()), ("generation", pa.int64()),
                          ("event_type", pa.string()),
                          ("event_time", pa.timestamp("us", tz="UTC")),
                          ("received_time", pa.timestamp("us", tz="UTC"))])
REVIEW_TYPES = pa.schema([("listing_id", pa.int64()), ("id", pa.int64()), ("date", pa.date32()),
                          ("reviewer_id", pa.int64()), ("reviewer_name", pa.string()),
                          ("comments", pa.string())])
CALENDAR_TYPES = pa.schema([("listing_id", pa.int64()), ("date", pa.date32()),
                            ("available", pa.string()), ("price", pa.string())])


def deliver(root: str, name: str, rows: list[tuple], types: pa.Schema) -> None:
    """Land one delivery file in the stream's folder."""
    table = pa.Table.from_pylist([dict(zip(types.names, r)) for r in rows], schema=types)
    pq.write_table(table, os.path.join(root, name))


def notice(event_id, name, minutes, received_delay=0, size=10, kind="OBJECT_FINALIZE",
           bucket="landing"):
    at = T0 + dt.timedelta(minutes=minutes)
    return (event_id, bucket, name, size, event_id * 10, kind, at,
            at + dt.timedelta(minutes=received_delay))


def review_row(listing, review_id, day, comment="ok"):
    return (listing, review_id, dt.date(2025, 1, 1) + dt.timedelta(days=day), 500 + (review_id or 0),
            "Guest", comment)


def test_review_streams_count_each_review_once(spark, scratch_dir):
    deliver(scratch_dir, "reviews_details_1.parquet",
            [review_row(1, 10, 0), review_row(1, 10, 0), review_row(1, 11, 40),
             review_row(None, 12, 1), review_row(2, None, 1)], REVIEW_TYPES)
    reviews.reviews_stream_dedup(spark, scratch_dir)
    reviews.reviews_stream_monthly_counts(spark, scratch_dir)
    # An edited repeat of review 10 and a review dated 400 days before the newest arrive later.
    deliver(scratch_dir, "reviews_details_2.parquet",
            [review_row(1, 10, 0, comment="edited"), review_row(1, 13, -360)], REVIEW_TYPES)
    passed = reviews.reviews_stream_dedup(spark, scratch_dir)
    counts = reviews.reviews_stream_monthly_counts(spark, scratch_dir)
    assert sorted(r["id"] for r in passed.collect()) == [10, 11, 12, 13]
    expected = [(1, 2024, 1, 1), (1, 2025, 1, 1), (1, 2025, 2, 1)]
    assert sorted(tuple(r) for r in counts.collect()) == expected
    # A run with nothing new leaves the counts as they are.
    again = reviews.reviews_stream_monthly_counts(spark, scratch_dir)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_calendar_upsert_replaces_nights(spark, scratch_dir):
    d = dt.date(2026, 5, 1)
    deliver(scratch_dir, "calendar_1.parquet",
            [(1, d, "t", "$50.00"), (1, d + dt.timedelta(1), "t", "$50.00"), (None, d, "t", "$1"),
             (2, None, "f", None)], CALENDAR_TYPES)
    calendar_upsert.calendar_stream_upsert(spark, scratch_dir)
    deliver(scratch_dir, "calendar_2.parquet", [(1, d, "f", "$70.00")], CALENDAR_TYPES)
    current = calendar_upsert.calendar_stream_upsert(spark, scratch_dir)
    expected = [(1, d, "f", "$70.00"), (1, d + dt.timedelta(1), "t", "$50.00")]
    assert sorted(tuple(r) for r in current.collect()) == expected
    again = calendar_upsert.calendar_stream_upsert(spark, scratch_dir)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_merges_lose_nothing_when_the_clock_is_set_back(spark, scratch_dir):
    night = dt.date(2026, 5, 1)
    log, table = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "nights")

    def change(listing, price, hour):
        rows = [(listing, night, "t", price, T0 + dt.timedelta(hours=hour))]
        (spark.createDataFrame(rows, calendar_upsert.CHANGES_SCHEMA).coalesce(1)
         .write.mode("append").parquet(log))
        changes = spark.read.schema(calendar_upsert.CHANGES_SCHEMA).parquet(log)
        merged = calendar_upsert.merge_changes(spark, table, changes)
        return {r["listing_id"]: r["price"] for r in merged.collect()}

    assert change(1, "$50", 9) == {1: "$50"}
    assert change(2, "$60", 3) == {1: "$50", 2: "$60"}
    assert change(1, "$70", 2) == {1: "$70", 2: "$60"}


def test_review_store_merge_is_idempotent_and_replaces(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    cols = "listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string, comments string"
    first = spark.createDataFrame([review_row(1, 10, 0), review_row(1, 11, 0),
                                   review_row(1, 11, 0), review_row(2, None, 0)], cols)
    assert review_store.merge_reviews(spark, store, first).count() == 2
    version, _ = review_store.current_version(spark, store)
    review_store.merge_reviews(spark, store, first)
    assert review_store.current_version(spark, store)[0] == version
    edit = spark.createDataFrame([review_row(1, 11, 0, comment="edited"), review_row(3, 12, 0)],
                                 cols)
    merged = {r["id"]: r["comments"] for r in
              review_store.merge_reviews(spark, store, edit).collect()}
    assert merged == {10: "ok", 11: "edited", 12: "ok"}
