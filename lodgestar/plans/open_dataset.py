"""Publish gift shop sales as an open dataset without customers, source transaction ids or times of day.

Each publication is a self-contained, versioned folder with three plain Parquet tables, their schema
and a data card. It is staged first and moved to its final path only once complete and validated.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions.dates import month_label
from lodgestar.functions.money import line_total, sum_money
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.numbering import add_row_numbers
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.plans.data_card import (
    DATASET_FOREIGN_KEYS,
    render_data_card,
    render_schema_json,
)
from lodgestar.quality.checks import check_foreign_keys
from lodgestar.quality.privacy import validate_no_pii_names, validate_no_pii_values
from lodgestar.session import run_concurrently, temporary_spools
from lodgestar.sources.files import Folder
from lodgestar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

SALE_COLUMNS = (
    "transaction_date",
    "property_id",
    "product_id",
    "quantity",
    "sale_amount",
    "payment_method",
    "payment_status",
)


class BrokenDatasetError(RuntimeError):
    """Staged transactions reference hotels or products missing from the dataset. Nothing was published."""


@dataclass(frozen=True)
class Publication:
    """The path of a published dataset, with ``counts`` of each table's rows and of excluded sales.

    Excluded sales count as ``skipped`` if their hotel or product is unpublished, otherwise as ``outside_calendar``.
    """

    path: str
    counts: dict[str, int]


def publish_gift_sales(
    warehouse: Warehouse, destination: str, scan_values: bool = False
) -> Publication:
    """Publish a snapshot as the latest version in ``destination``, unless the PII check fails.

    The check always covers column names. With ``scan_values`` it also covers string column values.
    """
    spark = warehouse.spark
    warehouse = warehouse.snapshot()
    warehouse.require("fact_gift_shop_sales")
    shop_property_ids = warehouse.read("dim_shop").selectExpr(
        "located_at AS property_id"
    )
    hotels = warehouse.read("dim_property").join(
        shop_property_ids, "property_id", "left_semi"
    )
    products = warehouse.read("dim_gift_product")
    dates = warehouse.read("dim_date").selectExpr(
        "date_key", "full_date AS transaction_date"
    )
    sales = (
        warehouse.read("fact_gift_shop_sales")
        .join(broadcast_catalog(dates), "date_key", "left")
        .join(
            broadcast_catalog(hotels.select("property_key", "property_id")),
            "property_key",
            "left",
        )
        .join(
            broadcast_catalog(products.select("gift_product_key", "product_id")),
            "gift_product_key",
            "left",
        )
        .withColumn(
            "is_known", F.expr("property_id IS NOT NULL AND product_id IS NOT NULL")
        )
    )
    tables = {
        "properties": hotels.select("property_id", "name", "city", "state", "zip"),
        "products": products.select("product_id", "name", "price", "category"),
        "transactions": sales.filter(
            "is_known AND transaction_date IS NOT NULL"
        ).select(*SALE_COLUMNS),
    }
    validate_no_pii_names(tables)
    if scan_values:
        validate_no_pii_values(tables)

    folder = Folder(spark, destination)
    staging_dir = f"_unfinished/{uuid.uuid4().hex}"
    staged_tables = _write_tables(tables, f"{folder.path}/{staging_dir}")
    summaries = [
        check_foreign_keys(staged_tables, DATASET_FOREIGN_KEYS).selectExpr(
            "sum(null_rows + orphan_rows)"
        ),
        staged_tables["transactions"].selectExpr(
            "min(transaction_date)", "max(transaction_date)"
        ),
        *(df.selectExpr(f"count(*) AS {name}") for name, df in staged_tables.items()),
        sales.selectExpr(
            "count_if(NOT is_known) AS skipped",
            "count_if(is_known AND transaction_date IS NULL) AS outside_calendar",
        ),
    ]
    [fk_violations], date_range, *count_rows = run_concurrently(
        spark, lambda summary: summary.first(), summaries
    )
    if fk_violations:
        raise BrokenDatasetError(
            f"{fk_violations} references of the transactions lead out of the dataset"
        )

    counts = {name: count for row in count_rows for name, count in row.asDict().items()}
    folder.create_text(f"{staging_dir}/schema.json", render_schema_json(staged_tables))
    folder.create_text(
        f"{staging_dir}/README.md", render_data_card(counts, *date_range, scan_values)
    )
    version = folder.highest_number("*-gift-sales") + 1
    while not folder.move(staging_dir, name := f"{version:06d}-gift-sales"):
        version += 1
    logger.info("published the open dataset as %s: %s", name, counts)
    return Publication(f"{folder.path}/{name}", counts)


def _write_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    spark = tables["transactions"].sparkSession

    def write_table(name: str) -> DataFrame:
        df = (
            _with_anonymous_ids(tables[name])
            if name == "transactions"
            else tables[name]
        )
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    with temporary_spools(spark):
        return dict(zip(tables, run_concurrently(spark, write_table, tables)))


def _with_anonymous_ids(sales: DataFrame) -> DataFrame:
    """Add a sequential ``transaction_id``, ordered by a hash of each sale's published values.

    The order depends only on the published rows, so it leaks nothing about the source.
    Ties between identical rows are broken by input partition id, which keeps a large group of
    duplicates from skewing one task and does not affect any published value.
    """
    with_partition_id = sales.withColumn("_split", F.spark_partition_id())
    numbered = add_row_numbers(
        with_partition_id,
        [F.xxhash64(*sales.columns), *sales.columns, "_split"],
        "transaction_id",
    )
    return numbered.select("transaction_id", *sales.columns)


def describe_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Summarize each published table's columns, row count and distinct ids, plus sales revenue and date range."""
    sales_metrics = [
        sum_money(line_total("sale_amount")).alias("revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    ]

    def describe_table(name: str) -> DataFrame:
        df = spark.read.option("recursiveFileLookup", True).parquet(f"{path}/{name}")
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            F.count_distinct(df[0]).alias("distinct_ids"),
            *(sales_metrics if name == "transactions" else ()),
        )

    return union_all(map(describe_table, ("properties", "products", "transactions")))


def sales_breakdowns(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate published sales and their list value by category, hotel, state, month and payment method.

    The sales are scanned once and pre-aggregated into a small cube, from which all five breakdowns are rolled up.
    """
    hotels, products = (
        spark.read.parquet(f"{path}/{name}") for name in ("properties", "products")
    )
    sales = spark.read.parquet(f"{path}/transactions").join(
        broadcast_catalog(products), "product_id"
    )
    cube = sales.groupBy(
        "category",
        "property_id",
        "payment_method",
        F.trunc("transaction_date", "month").alias("month"),
    ).agg(
        F.count("*").alias("items"),
        F.sum("quantity").alias("units"),
        F.sum(line_total("sale_amount")).alias("revenue"),
        F.sum(line_total("price")).alias("list_value"),
    )
    labels = {
        "property": F.col("property_id").cast("string"),
        "month": month_label(F.year("month"), F.month("month")),
    }
    unpivoted = (
        cube.join(hotels.select("property_id", "state"), "property_id")
        .withColumns(labels)
        .unpivot(
            ["items", "units", "revenue", "list_value"],
            ["category", "property", "state", "month", "payment_method"],
            "breakdown",
            "label",
        )
    )
    return unpivoted.groupBy("breakdown", "label").agg(
        F.sum("items").alias("items"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        sum_money("list_value").alias("list_value"),
    )
