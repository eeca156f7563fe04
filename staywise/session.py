"""Session settings the library is designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (a hot booking id or property)
# and turns joins against small measured sides into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins in a row on one key share a shuffle; splitting a hot key is worth another.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streams keep a count per booking id; this store holds them on disk rather than in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """Initial shuffle partitions for an input size; adaptive execution coalesces from there."""
    return max(minimum, -(-input_bytes // target_bytes))


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``checkpoint_dir`` must be a folder every executor can reach; it is only
    set here when given. ``input_bytes`` sizes the initial shuffle partitions.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if input_bytes:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
