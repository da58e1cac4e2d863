"""Library-specific Spark settings. They affect execution plans but never results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting read from the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum rows per key in a single task; larger groups are split.
MAX_GROUP_ROWS = IntSetting("spark.tickerloom.maxGroupRows", 200_000)

# Target rows per sort or aggregation task when writing or validating a full history.
BULK_TASK_ROWS = IntSetting("spark.tickerloom.bulkTaskRows", 500_000)

# Broadcast threshold in bytes; larger tables are shuffled.
MAX_BROADCAST_BYTES = IntSetting("spark.tickerloom.maxBroadcastBytes", 32 << 20)

# Stores and streaming tables compact their small batches when the total batch count exceeds this.
MAX_LIVE_BATCHES = IntSetting("spark.tickerloom.maxLiveBatches", 64)

# Number of symbol buckets in a new price store. A load reads only the affected buckets.
SYMBOL_BUCKETS = IntSetting("spark.tickerloom.symbolBuckets", 16)

# Number of symbol buckets per date partition in a new broker store.
BROKER_BUCKETS = IntSetting("spark.tickerloom.brokerBuckets", 4)
