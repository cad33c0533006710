"""Build small DataFrames from literal rows, such as model coefficients, without Python workers."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lodgestar.sources.files import to_json


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given ``schema``. Missing fields are null."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(
        F.lit(to_json(rows)), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).filter(F.lit(False))
