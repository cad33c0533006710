"""Profile tables before loading them: schemas, row counts and column statistics."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lodgestar.operators.aggregates import union_all
from lodgestar.sources.literals import create_literal_df, create_empty_df

# The event-time column of each source event table.
TIME_COLUMNS = {
    "hotel_event": "event_date",
    "transact": "transaction_date",
    "gift_transactions": "sold_at",
}

PROFILE_SCHEMA = (
    "column_no int, row_count bigint, null_count bigint, distinct_count bigint, "
    "min_number double, max_number double, min_time timestamp_ntz, max_time timestamp_ntz, "
    "min_text string, max_text string"
)
MIN_MAX_TYPES = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, position and type of every top-level column."""
    column_metadata = [
        {
            "table_name": table,
            "column_name": field.name,
            "position": position,
            "column_type": field.dataType.simpleString(),
        }
        for table, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_literal_df(
        spark,
        column_metadata,
        "table_name string, column_name string, position int, column_type string",
    )


def describe_tables(
    tables: Mapping[str, DataFrame], time_columns: Mapping[str, str] = TIME_COLUMNS
) -> DataFrame:
    """Return each table's column and row counts, plus the time range for tables in ``time_columns``."""

    def describe_table(table: str, df: DataFrame) -> DataFrame:
        time_expr = f"`{time_columns[table]}`" if table in time_columns else "NULL"
        return df.agg(
            F.lit(table).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.expr("count(*) AS row_count"),
            F.expr(f"cast(min({time_expr}) AS timestamp_ntz) AS first_time"),
            F.expr(f"cast(max({time_expr}) AS timestamp_ntz) AS last_time"),
        )

    return union_all(describe_table(table, df) for table, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max of all atomic columns, reading each column once.

    Columns of the same type are unioned and counted by value, which combines duplicates map-side
    and distributes distinct values evenly across partitions. All statistics derive from those counts.
    """
    column_metadata = []
    dfs_by_type = defaultdict(list)
    for table, df in tables.items():
        for field in df.schema:
            if isinstance(field.dataType, AtomicType):
                column_index = len(column_metadata)
                column_metadata.append(
                    {
                        "column_no": column_index,
                        "table_name": table,
                        "column_name": field.name,
                    }
                )
                dfs_by_type[field.dataType].append(
                    df.selectExpr(
                        f"{column_index} AS column_no", f"`{field.name}` AS value"
                    )
                )
    spark = next(iter(tables.values())).sparkSession
    stats_dfs = [
        _compute_column_stats(union_all(dfs), _classify_data_type(data_type))
        for data_type, dfs in dfs_by_type.items()
    ]
    return (
        create_literal_df(
            spark,
            column_metadata,
            "column_no int, table_name string, column_name string",
        )
        .join(
            union_all([create_empty_df(spark, PROFILE_SCHEMA), *stats_dfs]),
            "column_no",
            "left",
        )
        .drop("column_no")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def _compute_column_stats(column_values: DataFrame, type_category: str) -> DataFrame:
    value_counts = column_values.groupBy("column_no", "value").count()
    return value_counts.groupBy("column_no").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr(
            f"cast(min(value) AS {MIN_MAX_TYPES[type_category]}) AS min_{type_category}"
        ),
        F.expr(
            f"cast(max(value) AS {MIN_MAX_TYPES[type_category]}) AS max_{type_category}"
        ),
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return (
        "time"
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        else "text"
    )
