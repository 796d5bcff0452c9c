"""Session settings the jobs are designed for, to apply when building a cluster session.

The library never changes a running session; callers pass these to their session builder::

    builder = SparkSession.builder.appName("staymart")
    for key, value in staymart.settings.recommended(shuffle_partitions=4000).items():
        builder = builder.config(key, value)

Adaptive execution coalesces small shuffle partitions, splits skewed join partitions and
turns joins into broadcasts when a side measures under the threshold. The streams keep seen
ids and keyed state in RocksDB on executor disks rather than on the JVM heap.
"""

from __future__ import annotations

# Settings for large clusters, keyed by Spark configuration name.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended(shuffle_partitions: int | None = None) -> dict[str, str]:
    """The recommended settings, with the shuffle partition count if given.

    Size the count so that the largest shuffle stays near 256 MB per partition, for example
    total shuffle bytes of the biggest stage divided by 256 MB.
    """
    conf = dict(RECOMMENDED)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf
