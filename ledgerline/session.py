"""Spark settings the jobs are designed for.

The jobs leave physical choices to Spark's planner and adaptive execution;
these settings keep that machinery on and sized for large inputs:

* adaptive execution coalesces small shuffle partitions, splits skewed join
  partitions and splits skewed partitions of the ``rebalance`` used before
  partitioned writes;
* scan splits and post-shuffle partitions aim at a few hundred megabytes,
  which fit executor memory and keep task counts manageable on large inputs;
* streaming state lives in RocksDB, so large key sets do not sit on the heap;
* broadcast joins stay limited to sides Spark measures below the threshold
  (the run calendar, per-file and per-date aggregates), with a sort-merge or
  shuffled hash join beyond it.
"""

from pyspark.sql import SparkSession

LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streaming state (dedup keys, per-date counts) kept in RocksDB on local
    # disk and checkpointed, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Bytes of shuffle data one post-shuffle partition should hold.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, minimum: int = 200) -> int:
    """Initial shuffle partitions for an expected shuffle size; adaptive execution coalesces down."""
    return max(minimum, -(-shuffle_bytes // TARGET_PARTITION_BYTES))


def builder(app_name: str, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings above; master and resources come from the launcher."""
    b = SparkSession.builder.appName(app_name)
    for key, value in LARGE_INPUT_SETTINGS.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
