"""Upload sessions, and uploads matched with their snapshot's marker, from storage notices.

Notices pass through tables that each stream appends to exactly once:

``first``
    the first delivery of every notice. Ids seen are remembered for a week.
``late``
    notices received more than an hour after their event, set aside from both jobs.
``sessions`` or ``matches``
    what a job found. An hour without word is how long event times can lag behind, so
    that is how long sessions, uploads and markers stay in memory after they could last change.

Spark closes a session when later notices prove that it is over. To close the last ones, a job
can be told that its input is final: a clock row with a later time then joins the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staymart.sources import schemas
from staymart.sources.storage import job_folder, read_or_empty
from staymart.streaming.arrivals import (FINALIZE, MARKER, SNAPSHOT_FILES, SNAPSHOT_PATH,
                                         run_to_table, snapshot_objects, stream_notices)

LATE_AFTER = "1 hour"
SESSION_GAP = "30 minutes"
MARKER_WITHIN = "2 hours"
# How long the id of a notice is remembered, since storage may deliver it again, and how far
# notices may be out of the order in which they were received.
REMEMBERED = pd.Timedelta(days=7)
OUT_OF_ORDER = "1 day"
# Far enough ahead of the last event for everything before to be closed.
CLOCK_AHEAD = "4 hours"
SESSION = ("bucket string, session_start timestamp, session_end timestamp, notices bigint, "
           "uploaded_bytes bigint")
MATCH = ("event_id bigint, bucket string, snapshot string, file string, uploaded_time timestamp, "
         "ready_time timestamp")

_ON_TIME_SQL = f"""
SELECT unnest(n) FROM (
    SELECT arg_min(f, {{'r': received_time, 'b': bucket, 'n': name}}) AS n
    FROM file_arrivals f GROUP BY event_id)
WHERE n.received_time - n.event_time <= INTERVAL '{LATE_AFTER}'
"""

UPLOAD_SESSIONS_SQL = f"""
WITH n AS ({_ON_TIME_SQL}),
s AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY bucket ORDER BY event_time)
                > INTERVAL '{SESSION_GAP}' AS opens FROM n),
g AS (SELECT *, count(*) FILTER (WHERE opens) OVER (
          PARTITION BY bucket ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM s)
SELECT bucket, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS notices,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE event_type = '{FINALIZE}'), 0) AS BIGINT)
       AS uploaded_bytes
FROM g GROUP BY bucket, session
"""

UPLOAD_MARKER_MATCH_SQL = f"""
WITH o AS (SELECT event_id, bucket, size_bytes, event_time,
                  regexp_extract(name, '{SNAPSHOT_PATH}', 1) AS snapshot,
                  regexp_extract(name, '{SNAPSHOT_PATH}', 2) AS file
           FROM ({_ON_TIME_SQL}) WHERE event_type = '{FINALIZE}'),
m AS (SELECT * FROM o WHERE file = '{MARKER}' AND size_bytes > 0)
SELECT u.event_id, u.bucket, u.snapshot, u.file, u.event_time AS uploaded_time,
       min(m.event_time) AS ready_time
FROM o u LEFT JOIN m ON u.bucket = m.bucket AND u.snapshot = m.snapshot
     AND m.event_time BETWEEN u.event_time AND u.event_time + INTERVAL '{MARKER_WITHIN}'
WHERE u.file IN ({", ".join(f"'{name}'" for name in SNAPSHOT_FILES)})
GROUP BY ALL
"""


def first_received(notices: DataFrame) -> DataFrame:
    """Pass on each notice of a stream once: the delivery received first.

    Of deliveries received at the same time the one with the smaller bucket and name counts.
    """
    columns = notices.columns

    def keep_first(key: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = state.exists
        rows = pd.concat(batches).sort_values(["received_time", "bucket", "name"])
        state.update((True,))
        forget = (rows["received_time"].iloc[-1] + REMEMBERED).timestamp() * 1000
        state.setTimeoutTimestamp(max(int(forget), state.getCurrentWatermarkMs() + 1))
        if not known:
            yield rows[columns].head(1)

    return (notices.where(F.col("event_id").isNotNull())
            .withWatermark("received_time", OUT_OF_ORDER).groupBy("event_id")
            .applyInPandasWithState(keep_first, notices.schema, "seen boolean", "append",
                                    GroupStateTimeout.EventTimeTimeout))


def is_late() -> F.Column:
    """Received too long after the event to count."""
    return F.col("received_time") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}")


def notices_on_time(spark: SparkSession, notices: DataFrame, folder: str, final: bool) -> DataFrame:
    """Drain ``notices`` into the tables ``first`` and ``late``; stream on those that count.

    The stream returned also has the clock rows, which have no ``event_id``.
    """
    run_to_table(first_received(notices), f"{folder}/first", f"{folder}/first_checkpoint")

    def stream(table: str) -> DataFrame:
        return spark.readStream.schema(schemas.FILE_ARRIVALS).parquet(f"{folder}/{table}")

    run_to_table(stream("first").where(is_late()), f"{folder}/late", f"{folder}/late_checkpoint")
    ahead = F.max("event_time") + F.expr(f"INTERVAL {CLOCK_AHEAD}")
    known = read_or_empty(spark, f"{folder}/first", schemas.FILE_ARRIVALS).where(~is_late())
    clock = known.limit(0).unionByName(known.agg(ahead.alias("event_time")).where(F.lit(final)),
                                       allowMissingColumns=True)
    clock.write.mode("append").parquet(f"{folder}/clock")
    return stream("first").where(~is_late()).unionByName(stream("clock"))


def sessions(notices: DataFrame) -> DataFrame:
    """Sessions of each bucket: notices that follow each other within ``SESSION_GAP``."""
    size = F.when(F.col("event_type") == FINALIZE, F.col("size_bytes"))
    # A session ends before its gap is over, so one more instant lets a full gap count.
    gap = F.session_window("event_time", f"{SESSION_GAP} 1 microsecond")
    return (notices.withWatermark("event_time", LATE_AFTER).groupBy("bucket", gap)
            .agg(F.min("event_time").alias("session_start"),
                 F.max("event_time").alias("session_end"), F.count("event_id").alias("notices"),
                 F.coalesce(F.sum(size), F.lit(0)).alias("uploaded_bytes"))
            .where(F.col("notices") > 0)
            .select("bucket", "session_start", "session_end", "notices", "uploaded_bytes"))


def matches(notices: DataFrame) -> DataFrame:
    """Each upload of an extract with every marker that follows it in time, or with none.

    Clock rows stay in the result, without an ``event_id``. Spark would apply a filter on it, or
    on missing keys, before it reads the time from them.
    """
    clock = F.col("event_id").isNull()
    nowhere = [F.lit("").alias(name) for name in ("bucket", "snapshot", "object")]
    objects = snapshot_objects(notices).unionByName(
        notices.where(clock).select("event_id", *nowhere, "event_time"), allowMissingColumns=True)
    uploads = (objects.where(clock | F.col("object").isin(*SNAPSHOT_FILES))
               .select("event_id", "bucket", "snapshot", F.col("object").alias("file"),
                       F.col("event_time").alias("uploaded_time"))
               .withWatermark("uploaded_time", LATE_AFTER))
    markers = (objects.where(clock | ((F.col("object") == MARKER) & (F.col("size_bytes") > 0)))
               .select(F.col("bucket").alias("marker_bucket"),
                       F.col("snapshot").alias("marker_snapshot"),
                       F.col("event_time").alias("ready_time"))
               .withWatermark("ready_time", LATE_AFTER))
    follows = ((F.col("bucket") == F.col("marker_bucket"))
               & (F.col("snapshot") == F.col("marker_snapshot"))
               & (F.col("ready_time") >= F.col("uploaded_time"))
               & (F.col("ready_time") <= F.col("uploaded_time")
                  + F.expr(f"INTERVAL {MARKER_WITHIN}")))
    return (uploads.join(markers, follows, "left_outer")
            .select("event_id", "bucket", "snapshot", "file", "uploaded_time", "ready_time"))


def follow_sessions(spark: SparkSession, notices: DataFrame, folder: str,
                    final: bool = False) -> DataFrame:
    """Add the sessions that the stream ``notices`` has closed to a table, and return it.

    With ``final``, all sessions are closed; notices that would still belong to them are
    dropped from then on.
    """
    on_time = notices_on_time(spark, notices, folder, final)
    run_to_table(sessions(on_time), f"{folder}/sessions", f"{folder}/sessions_checkpoint")
    return read_or_empty(spark, f"{folder}/sessions", SESSION)


def follow_markers(spark: SparkSession, notices: DataFrame, folder: str,
                   final: bool = False) -> DataFrame:
    """Each upload with the earliest marker that released it; NULL if none did in time.

    An upload without a marker appears once none can match any more, or with ``final``.
    """
    on_time = notices_on_time(spark, notices, folder, final)
    run_to_table(matches(on_time), f"{folder}/matches", f"{folder}/matches_checkpoint")
    found = read_or_empty(spark, f"{folder}/matches", MATCH)
    return (found.where(F.col("event_id").isNotNull())
            .groupBy("event_id", "bucket", "snapshot", "file", "uploaded_time")
            .agg(F.min("ready_time").alias("ready_time")))


def upload_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All upload sessions in the notices under ``root``, the last ones closed too."""
    return follow_sessions(spark, stream_notices(spark, root),
                           job_folder(spark, root, "upload_sessions"), final=True)


def upload_marker_match(spark: SparkSession, root: str) -> DataFrame:
    """All uploads under ``root`` with the time their snapshot was released, or NULL."""
    return follow_markers(spark, stream_notices(spark, root),
                          job_folder(spark, root, "upload_marker_match"), final=True)
