"""The four rules that every warehouse run is validated against."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.customers.names import count_name_overlap
from lodgestar.governance.run_log import Run
from lodgestar.operators.aggregates import drill_across
from lodgestar.quality.checks import (
    ForeignKey,
    check_complete,
    check_date_coverage,
    check_foreign_keys,
)
from lodgestar.session import run_concurrently
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.loads import REVENUE
from lodgestar.warehouse.schemas import DATED_FACT_SCHEMAS
from lodgestar.warehouse.tables import Warehouse

logger = logging.getLogger(__name__)

CRITICAL_COLUMNS = {
    "dim_customer": ("first_name", "last_name"),
    "fact_revenue": ("date_key", "amount_per"),
    "fact_payroll": ("date_key", "gross_pay", "net_pay"),
}


@dataclass(frozen=True)
class Rule:
    """A validation rule.

    ``measure`` returns one row with ``records_checked``, ``records_failed`` and optionally ``notes``.
    """

    name: str
    description: str
    measure: Callable[[Warehouse, Sources], DataFrame]


def _check_revenue_integrity(warehouse: Warehouse, _sources: Sources) -> DataFrame:
    """Check the revenue fact's referential integrity, counting one failure per null or orphaned key in a row."""
    foreign_keys = [
        ForeignKey(REVENUE.table, dimension.key, dimension.table, dimension.key)
        for dimension in REVENUE.dimensions
    ]
    tables = {
        name: warehouse.read(name)
        for name in (REVENUE.table, *(key.parent_table for key in foreign_keys))
    }
    return check_foreign_keys(tables, foreign_keys).agg(
        F.max("row_count").alias("records_checked"),
        F.expr("sum(null_rows + orphan_rows)").alias("records_failed"),
    )


def _check_completeness(warehouse: Warehouse, _sources: Sources) -> DataFrame:
    checks = [
        check_complete(warehouse.read(table), columns)
        for table, columns in CRITICAL_COLUMNS.items()
    ]
    return drill_across([], *checks)


def _check_date_coverage(warehouse: Warehouse, _sources: Sources) -> DataFrame:
    """Check that ``dim_date`` covers every date in the fact tables.

    An unreadable fact table counts as one failed check and is listed in the notes with its error.
    """

    def read_date_keys(table: str) -> DataFrame:
        return warehouse.read(table).selectExpr("date_key", "1 AS row_count")

    fact_readers = {
        table: partial(read_date_keys, table) for table in DATED_FACT_SCHEMAS
    }
    coverage = check_date_coverage(fact_readers, warehouse.read("dim_date")).fillna(1)
    return coverage.agg(
        F.sum("days_checked").alias("records_checked"),
        F.sum("days_missing").alias("records_failed"),
        F.expr("listagg(fact_table || ' is unreadable: ' || error, '; ') AS notes"),
    )


def _check_customer_overlap(_warehouse: Warehouse, sources: Sources) -> DataFrame:
    return count_name_overlap(sources["hotel_customer"], sources["gift_customers"])


RULES = (
    Rule(
        "fk_integrity_revenue",
        "Every revenue row points to a stored hotel, customer and product",
        _check_revenue_integrity,
    ),
    Rule(
        "null_completeness_check",
        "Customer names and the dates and amounts of revenue and payroll are filled",
        _check_completeness,
    ),
    Rule(
        "date_range_coverage",
        "The calendar holds every day on which a fact has rows",
        _check_date_coverage,
    ),
    Rule(
        "cross_source_customer_overlap",
        "Customers, known by name and state, appear in both source systems",
        _check_customer_overlap,
    ),
)


def validate_warehouse(warehouse: Warehouse, sources: Sources, run: Run) -> None:
    """Validate the warehouse tables against all rules and log one result per rule under ``run``."""
    snapshot = warehouse.snapshot()
    snapshot.require(REVENUE.table)

    def evaluate_rule(rule: Rule) -> dict[str, str | int | None]:
        metrics = rule.measure(snapshot, sources).first().asDict()
        checked = metrics["records_checked"]
        failed = metrics["records_failed"]
        level = logging.WARNING if failed else logging.INFO
        logger.log(level, "%s: %d of %d records failed", rule.name, failed, checked)
        return {
            "rule_name": rule.name,
            "rule_description": rule.description,
            "records_checked": checked,
            "records_passed": checked - failed,
            "records_failed": failed,
            "notes": metrics.get("notes"),
        }

    run.log("validation", run_concurrently(warehouse.spark, evaluate_rule, RULES))
