"""Load individual tables from a source directory. Each function returns the stored table after the load.

If ``warehouse_dir`` is omitted, the load targets a new, empty warehouse in the session's shared directory.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgestar.sources.systems import Sources
from lodgestar.warehouse import dimensions, loads
from lodgestar.warehouse.gifts import count_rejects_by_reason
from lodgestar.warehouse.schemas import GIFT_REJECTS
from lodgestar.warehouse.tables import Warehouse, drop_audit_columns

logger = logging.getLogger(__name__)


def load_dim_property(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the hotel dimension, which is shared by all five fact tables."""
    return _load_and_read_dimension(
        spark, source_dir, warehouse_dir, dimensions.PROPERTY
    )


def load_dim_employee(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the employee dimension, excluding sensitive source columns."""
    return _load_and_read_dimension(
        spark, source_dir, warehouse_dir, dimensions.EMPLOYEE
    )


def load_dim_amenity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the amenity dimension from the hotels' amenity lists."""
    return _load_and_read_dimension(
        spark, source_dir, warehouse_dir, dimensions.AMENITY
    )


def load_dim_shop(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the shop dimension, with defaults for missing document fields."""
    return _load_and_read_dimension(spark, source_dir, warehouse_dir, dimensions.SHOP)


def load_dim_gift_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the gift product dimension, with defaults for missing fields and prices rounded to cents."""
    return _load_and_read_dimension(
        spark, source_dir, warehouse_dir, dimensions.GIFT_PRODUCT
    ).drop("till_name")


def load_fact_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the revenue fact: one row per bill line with date, hotel, customer and product keys."""
    return _load_and_read_fact(
        spark, source_dir, warehouse_dir, loads.REVENUE, ["transaction_date"]
    )


def load_fact_checkin(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the check-in fact: one row per check-in with date, hotel and customer keys."""
    return _load_and_read_fact(
        spark, source_dir, warehouse_dir, loads.CHECKINS, ["event_date"]
    )


def load_fact_gift_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the gift sales fact: one row per receipt item with date, hotel, shop and product keys."""
    return _load_and_read_fact(
        spark,
        source_dir,
        warehouse_dir,
        loads.GIFT_SALES,
        ["doc_id", "item_no", "sold_at"],
    )


def load_fact_payroll(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the payroll fact: one row per paycheck with dimension keys and total deductions, in cents."""
    return _load_and_read_fact(
        spark, source_dir, warehouse_dir, loads.PAYROLL, ["pay_date"]
    )


def load_fact_property_amenity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the hotel-amenity bridge table. A second load confirms that no pairs are left to insert."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = Sources(spark, source_dir)
    loads.load_star(warehouse, sources, loads.AMENITIES)
    loads.load_fact(warehouse, sources, loads.AMENITIES)
    return drop_audit_columns(warehouse.read(loads.AMENITIES.table))


def gift_load_rejects(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load gift sales and return the quarantined receipts and items. Counts per reason are logged."""
    warehouse = Warehouse(spark, warehouse_dir)
    loads.load_star(warehouse, Sources(spark, source_dir), loads.GIFT_SALES)
    rejects = drop_audit_columns(warehouse.read(GIFT_REJECTS), ["receipt"])
    logger.info("gift rejects by reason: %s", count_rejects_by_reason(rejects))
    return rejects


def _load_and_read_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    dimension: dimensions.Dimension,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions.load_dimension(warehouse, Sources(spark, source_dir), dimension)
    return drop_audit_columns(warehouse.read(dimension.table))


def _load_and_read_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    fact: loads.Fact,
    lineage_columns: Sequence[str],
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    loads.load_star(warehouse, Sources(spark, source_dir), fact)
    return drop_audit_columns(warehouse.read(fact.table), lineage_columns)
