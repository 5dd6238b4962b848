"""Spark settings the jobs are designed for.

The jobs rely on adaptive query execution: joins to dimensions become
broadcasts only when Spark's runtime statistics show the side is small
(``autoBroadcastJoinThreshold`` is the size check), shuffles are coalesced to
the advisory size, and a partition much larger than its siblings (the
best-selling book, a reseller buyer) is split by the skew-join rule. Every
setting here is a runtime SQL setting and can be applied to a running session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # stream state lives on local disk with checkpoints, not in executor memory
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(
    shuffle_bytes: int, cores: int, partition_bytes: int = 256 * 1024**2
) -> int:
    """A shuffle partition count for a job that shuffles about ``shuffle_bytes``.

    Each partition should hold about ``partition_bytes`` of shuffled data (it
    then sorts and aggregates in executor memory without spilling), and every
    core needs work: ``max(2 * cores, ceil(shuffle_bytes / partition_bytes))``.
    AQE only coalesces partitions (and splits skewed ones), so the count set
    is the upper bound it starts from. For example a job that shuffles 20 TB
    of pruned columns on 8,000 cores starts from about 80,000 partitions.
    """
    return max(2 * cores, -(-shuffle_bytes // partition_bytes))


def apply_recommended(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (and optionally the shuffle partition count).

    Without ``shuffle_partitions`` the session's own setting stays (see
    :func:`shuffle_partitions_for` for choosing one).
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def local_session(cores: int = 8, work: str | None = None) -> SparkSession:
    """A local session for trying the jobs on one machine (UI off).

    ``work`` becomes ``spark.checkpoint.dir``, the folder for job outputs and
    checkpoints; on a cluster, set that to a shared folder instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quire")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores * 2))
    )
    if work:
        builder = builder.config("spark.checkpoint.dir", work)
    return apply_recommended(builder.getOrCreate())
