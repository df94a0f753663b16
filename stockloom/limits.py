"""Size thresholds at which jobs switch from a simple plan to a scalable one.

Limits do not affect results beyond floating-point rounding. Each can be set in the session config.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Groups with at most this many rows are always processed by a single task.
MAX_GROUP_ROWS = Limit("spark.stockloom.maxGroupRows", 100_000)

# Larger ordered groups also stay in one task, up to this percentage of the average rows per task.
MAX_GROUP_PERCENT_OF_TASK = Limit("spark.stockloom.maxGroupPercentOfTask", 50)

# Maximum number of keys to broadcast as an exact set, for any purpose.
MAX_BROADCAST_KEYS = Limit("spark.stockloom.maxBroadcastKeys", 2_000_000)

# Maximum number of exact keys to broadcast as a scan filter. A refresh runs many such scans
# concurrently, and the driver holds a hash table for each.
MAX_SCAN_FILTER_KEYS = Limit("spark.stockloom.maxScanFilterKeys", 100_000)

# Maximum size of the Bloom filter broadcast for larger key sets; fits about 300 million keys.
MAX_BLOOM_FILTER_BYTES = Limit("spark.stockloom.maxBloomFilterBytes", 128 * 1024**2)

# Larger stored tables use key-range pruning instead of a full scan, at the cost of an extra job.
MAX_FULL_SCAN_ROWS = Limit("spark.stockloom.maxFullScanRows", 4_000_000)

# Bucket count, fixed at table creation. 0 derives it from the core count and the first batch.
BUCKETS = Limit("spark.stockloom.buckets", 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
