"""Entry points that run end-to-end jobs on a source directory and return a DataFrame to verify the result.

Directories that aren't specified default to new ones under the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.operators.aggregates import union_all
from lodgestar.plans import dashboards, open_dataset
from lodgestar.plans.refresh import (
    RunOptions,
    rebuild_gift_star,
    rebuild_hotel_stars,
    refresh_warehouse,
)
from lodgestar.session import new_temp_path
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.dimensions import GIFT_PRODUCT, PROPERTY, SHOP, load_dimension
from lodgestar.warehouse.loads import GIFT_SALES, load_star
from lodgestar.warehouse.schemas import STAR_TABLE_SCHEMAS
from lodgestar.warehouse.tables import Warehouse

HOTEL_STAR_KEYS = {
    "dim_date": "date_key",
    "dim_property": "property_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "fact_revenue": None,
    "fact_checkin": None,
}


def warehouse_full_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and validate the whole warehouse, and return each table's row count."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_warehouse(warehouse, Sources(spark, source_dir), RunOptions(full=True))
    return warehouse.status(STAR_TABLE_SCHEMAS)


def validation_suite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse and return the four validation results logged for that run."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = refresh_warehouse(warehouse, Sources(spark, source_dir))
    results = warehouse.log.validations().filter(F.col("run_id") == run_id)
    return results.select(
        "rule_name", "records_checked", "records_passed", "records_failed", "status"
    )


def populate_hotel_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the revenue and check-in star schemas, and report each table's row count and maximum key."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_hotel_stars(warehouse, Sources(spark, source_dir))
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"bigint(max({key or 'NULL'})) AS max_key",
        )
        for table, key in HOTEL_STAR_KEYS.items()
    )


def cross_source_gift_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new hotels, rebuild the gift sales star schema, and report row counts and skipped records."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources(spark, source_dir)
    load_dimension(warehouse, sources, PROPERTY)
    rejected_count = rebuild_gift_star(warehouse, sources)
    status = warehouse.status((SHOP.table, GIFT_PRODUCT.table, GIFT_SALES.table))
    is_fact = F.col("table_name") == GIFT_SALES.table
    return status.withColumn("skipped", F.when(is_fact, rejected_count).cast("bigint"))


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the warehouse, write the dashboard with its default filters, and return each panel's totals."""
    output_store = TableStore(spark, output_dir)
    dashboards.refresh_dashboard(
        _get_refreshed_warehouse(spark, source_dir, warehouse_dir), output_store
    )
    return dashboards.panel_totals(output_store)


def bi_report_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the warehouse, write the BI report's tables, and return its yearly measures."""
    output_store = TableStore(spark, output_dir)
    dashboards.refresh_bi_report(
        _get_refreshed_warehouse(spark, source_dir, warehouse_dir), output_store
    )
    return output_store.read(dashboards.YEARLY_MEASURES)


def publish_open_dataset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the gift sales star schema, publish it as the open dataset, and return the published transactions."""
    return spark.read.parquet(
        f"{_publish_dataset(spark, source_dir, warehouse_dir, output_dir)}/transactions"
    )


def open_dataset_breakdowns(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the open dataset, then compute sales breakdowns from the published files."""
    return open_dataset.sales_breakdowns(
        spark, _publish_dataset(spark, source_dir, warehouse_dir, output_dir)
    )


def _get_refreshed_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_warehouse(warehouse, Sources(spark, source_dir), RunOptions(validate=False))
    return warehouse


def _publish_dataset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    output_dir: str | None,
) -> str:
    warehouse = Warehouse(spark, warehouse_dir)
    load_star(warehouse, Sources(spark, source_dir), GIFT_SALES)
    return open_dataset.publish_gift_sales(
        warehouse, output_dir or new_temp_path(spark, "dataset")
    ).path
