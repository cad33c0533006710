"""Data-quality checks, profiles and PII scans of the tables in a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgestar.customers.names import count_name_overlap
from lodgestar.functions.dates import CALENDAR
from lodgestar.quality import checks, privacy, profile, source_rules
from lodgestar.sources.store import TableStore
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.dimensions import build_calendar
from lodgestar.warehouse.star import SourceStarSchema


def explore_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each source table's size and time range, and write column names and types to ``source_columns``."""
    tables = Sources(spark, source_dir).tables()
    TableStore(spark, output_dir).write(
        "source_columns", profile.describe_columns(tables)
    )
    return profile.describe_tables(tables)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and min/max of every atomic source column."""
    return profile.profile_columns(Sources(spark, source_dir).tables())


def pii_column_scan(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan each source column for PII, and write each table's pass/fail result to ``pii_verdicts``."""
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        scan_results = txn.save(
            "pii_columns", privacy.scan_columns(Sources(spark, source_dir).tables())
        )
        txn.write("pii_verdicts", privacy.summarize_pii_scan(scan_results))
    return scan_results


def foreign_key_inclusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned rows for each foreign key in the source tables."""
    return checks.check_foreign_keys(
        Sources(spark, source_dir).tables(), source_rules.FOREIGN_KEYS
    )


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each declared or assumed key is unique and non-null."""
    return source_rules.check_key_uniqueness(Sources(spark, source_dir))


def range_rule_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check for negative bill amounts, invalid quantities and hours, incorrect net pay and out-of-range dates."""
    return source_rules.check_range_rules(Sources(spark, source_dir))


def staged_revenue_orphans(
    spark: SparkSession, source_dir: str, products_as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Count the revenue lines a load would silently drop with a product dimension as of ``products_as_of``."""
    return source_rules.count_revenue_orphans(
        Sources(spark, source_dir), products_as_of
    )


def staged_null_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check critical fields in both source systems for nulls, before default values mask them."""
    return source_rules.check_null_completeness(Sources(spark, source_dir))


def bill_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the bills whose amounts do not reconcile with their line items."""
    sources = Sources(spark, source_dir)
    return source_rules.reconcile_bills(
        sources["transact"], sources["transaction_line"]
    )


def double_posting_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate bills, paychecks and receipts, and total the overstated amount."""
    return source_rules.count_duplicate_postings(Sources(spark, source_dir))


def date_range_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each fact, count the dates missing from the calendar and the rows affected."""
    star = SourceStarSchema(Sources(spark, source_dir))
    fact_readers = {
        "fact_revenue": lambda: star.revenue().selectExpr(
            "date_key", "line_count AS row_count"
        ),
        "fact_checkin": lambda: star.checkins().selectExpr(
            "date_key", "checkins AS row_count"
        ),
        "fact_gift_shop_sales": lambda: star.gift_sales().selectExpr(
            "date_key", "line_count AS row_count"
        ),
        "fact_payroll": lambda: star.payroll().selectExpr("date_key", "1 AS row_count"),
    }
    return checks.check_date_coverage(
        fact_readers, build_calendar(spark, CALENDAR)
    ).drop("error")


def cross_source_customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers present in both the hotel and gift shop systems, matched on name and state."""
    sources = Sources(spark, source_dir)
    return count_name_overlap(sources["hotel_customer"], sources["gift_customers"])
