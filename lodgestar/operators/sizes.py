"""Size checks that decide between a cheap plan for small inputs and a distributed one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_BYTES = 16 * 2**20
BYTES_PER_BROADCAST_ID = 16


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast ``rows`` automatically."""
    return estimate_size_bytes(rows) <= broadcast_limit(rows.sparkSession)


def broadcast_catalog(catalog: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table (hotels, shops, gift products, days) if it is small enough.

    These tables don't grow with sales, and their join keys are the most skewed. A table larger than
    ``CATALOG_BYTES`` falls back to a shuffle join, where Spark splits the skewed partitions.
    """
    return F.broadcast(catalog) if is_catalog_sized(catalog) else catalog


def is_catalog_sized(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= CATALOG_BYTES


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded or highly compressed data whose size the optimizer underestimates."""
    return rows.hint("merge")


def can_broadcast_ids(ids: DataFrame) -> bool:
    """Return whether a single-column DataFrame of ids fits the broadcast limit, using an exact count."""
    return ids.count() * BYTES_PER_BROADCAST_ID <= broadcast_limit(ids.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
