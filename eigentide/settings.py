"""Tuning settings read from the Spark session config. They affect how work is partitioned, but never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast; larger tables use a salted join.
BROADCAST_BYTES = Setting("spark.eigentide.broadcastBytes", 64 << 20)

# Maximum number of values per block. Larger matrices are split into blocks averaging a quarter of this size.
BLOCK_CELLS = Setting("spark.eigentide.blockCells", 250_000)

# Number of partial results merged in each step of a tree aggregation.
MERGE_FAN_IN = Setting("spark.eigentide.mergeFanIn", 256)

# Width of the time buckets used to sort a series. Timestamps are integer milliseconds, so this is
# also the maximum number of points per series in a bucket.
BUCKET_MILLIS = Setting("spark.eigentide.bucketMillis", 1 << 20)

# Maximum number of conflicting requests that one task resolves sequentially per pass.
SEQUENTIAL_REQUESTS = Setting("spark.eigentide.sequentialRequests", 50_000)

# Maximum input size per streaming micro-batch; a single file may exceed it.
BATCH_BYTES = Setting("spark.eigentide.batchBytes", 16 << 30)

# Partitioning of a new store's streaming state: the number of hash buckets for series or lists (0 means one per
# four cores), and the length of each time partition.
STATE_BUCKETS = Setting("spark.eigentide.stateBuckets", 0)
STATE_PERIOD_DAYS = Setting("spark.eigentide.statePeriodDays", 32)
