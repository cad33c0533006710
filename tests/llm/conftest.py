from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lodgestar.session import settings


@pytest.fixture
def at_scale(spark: SparkSession, at_scale: None) -> Iterator[None]:
    """Also disable AQE partition coalescing, which can hide partitioning bugs by colocating all rows."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
