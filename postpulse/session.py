"""Session settings the jobs are designed for.

Adaptive execution sizes shuffles at run time: the initial partition count
is set high, and AQE coalesces small partitions towards the advisory size
and splits skewed join partitions (a hot author or hashtag). Scans split
input files into pieces of ``max_partition_bytes``. All bucketing of post
time is UTC. Stored tables and checkpoints go to ``checkpoint_dir``, which
must be shared storage on a cluster.
"""

from typing import Dict, Optional

from pyspark.sql import SparkSession


def cluster_conf(
    checkpoint_dir: str,
    shuffle_partitions: int = 4000,
    advisory_partition_bytes: str = "256m",
    max_partition_bytes: str = "256m",
    broadcast_threshold: str = "64m",
) -> Dict[str, str]:
    """Settings for large inputs; override per deployment."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }


def build_session(
    app_name: str, checkpoint_dir: str, master: Optional[str] = None, overrides: Optional[Dict[str, str]] = None
) -> SparkSession:
    """A session with ``cluster_conf`` applied; ``overrides`` maps further setting names to values."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = cluster_conf(checkpoint_dir)
    conf.update(overrides or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
