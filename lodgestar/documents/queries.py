"""Mirror a source directory's tables in overwrite mode, then query the stored documents.

If ``output_dir`` is omitted, a new mirror is created in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgestar.documents import reports
from lodgestar.documents.mirror import mirror_tables, verify_mirror
from lodgestar.sources.schemas import HOTEL_TABLES
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources


def mirror_to_documents(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mirror all seven relational tables and reconcile row counts with the source."""
    store = TableStore(spark, output_dir)
    tables = Sources(spark, source_dir).tables(HOTEL_TABLES)
    mirror_tables(store, tables, clean=True)
    return verify_mirror(store, tables)


def mirror_read_back(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read back the mirrored paychecks to show every type conversion at row level."""
    paychecks = _build_mirror(spark, source_dir, output_dir, "payroll").read("payroll")
    return paychecks.selectExpr(
        "id",
        "employee_id",
        "property_id",
        "pay_period_start",
        "pay_period_end",
        "pay_date",
        "hours_regular",
        "hours_overtime",
        "bigint(gross_pay) AS gross_pay",
        "bigint(net_pay) AS net_pay",
    )


def doc_monthly_revenue(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly card revenue per hotel."""
    return reports.monthly_revenue(
        _build_mirror(spark, source_dir, output_dir, "transact", "hotel_property")
    )


def doc_revenue_by_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return revenue per product or service."""
    return reports.revenue_by_product(
        _build_mirror(spark, source_dir, output_dir, "transaction_line")
    )


def doc_monthly_checkins(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly check-in counts per hotel ID."""
    return reports.monthly_checkins(
        _build_mirror(spark, source_dir, output_dir, "hotel_event", "hotel_property")
    )


def _build_mirror(
    spark: SparkSession, source_dir: str, output_dir: str | None, *table_names: str
) -> TableStore:
    store = TableStore(spark, output_dir)
    mirror_tables(store, Sources(spark, source_dir).tables(table_names), clean=True)
    return store
