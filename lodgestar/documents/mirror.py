"""Mirror relational tables as JSON Lines collections for loading into a document store."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
)

from lodgestar.functions.money import sum_counts
from lodgestar.operators.aggregates import drill_across, with_totals
from lodgestar.session import run_concurrently
from lodgestar.sources.store import TableStore

# Every document repeats its field names, so uncompressed JSON is over ten times the size of the source table.
CODEC = "gzip"


def to_documents(df: DataFrame) -> DataFrame:
    """Recursively cast columns to types that a document store supports.

    Decimals become doubles and dates become midnight timestamps. Binary values become null, and null
    fields are omitted when the documents are written.
    """
    converted = {
        field.name: _to_document_value(df[field.name], field.dataType)
        for field in df.schema
    }
    return df.withColumns(converted)


def _to_document_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DecimalType():
            return value.cast("double")
        case DateType():
            return value.cast("timestamp_ntz")
        case BinaryType():
            return F.lit(None).cast("string")
        case ArrayType():
            return F.transform(
                value,
                lambda element: _to_document_value(element, data_type.elementType),
            )
        case MapType():
            return F.transform_values(
                value, lambda _, entry: _to_document_value(entry, data_type.valueType)
            )
        case StructType():
            fields = [
                _to_document_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case _:
            return value


def mirror_tables(
    store: TableStore, tables: Mapping[str, DataFrame], clean: bool = False
) -> None:
    """Write one compressed collection per table. Overwrite if ``clean`` is set, otherwise append."""
    mode = "replace" if clean else "append"
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            lambda name: txn.write(
                name,
                to_documents(tables[name]),
                mode,
                file_format="json",
                compression=CODEC,
            ),
            tables,
        )


def verify_mirror(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile source row counts with stored document counts, and count the stored top-level fields."""
    counts = []
    for name, source_df in tables.items():
        table_name_col = F.lit(name).alias("table_name")
        counts.append(source_df.agg(table_name_col, F.count("*").alias("source_rows")))
        counts.append(
            store.spark.read.text(store.paths(name)).agg(
                table_name_col,
                F.count("*").alias("document_count"),
                sum_counts(F.array_size(F.json_object_keys("value"))).alias(
                    "field_count"
                ),
            )
        )
    comparison_df = drill_across(["table_name"], *counts).withColumn(
        "counts_match", F.col("source_rows") == F.col("document_count")
    )
    return with_totals(comparison_df, all_match=F.bool_and("counts_match"))
