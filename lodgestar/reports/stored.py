"""Run read-only reports by name against a loaded warehouse, without access to the source systems."""

import inspect
from typing import Any

from pyspark.sql import DataFrame

from lodgestar.reports import queries
from lodgestar.warehouse.dimensions import PROPERTY
from lodgestar.warehouse.star import StoredStarSchema
from lodgestar.warehouse.tables import Warehouse

STORED_REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if "origin" in inspect.signature(report).parameters and not name.startswith("_")
}


class UnknownReportError(LookupError):
    """Raised when a report does not exist or cannot run on warehouse tables alone."""


def run_stored_report(warehouse: Warehouse, name: str, **filters: Any) -> DataFrame:
    """Run a report from ``STORED_REPORTS`` on the current warehouse state, forwarding ``filters`` to it."""
    if name not in STORED_REPORTS:
        raise UnknownReportError(
            f"{name} is none of the warehouse's reports: {', '.join(STORED_REPORTS)}"
        )
    warehouse.require(PROPERTY.table)
    return STORED_REPORTS[name](warehouse.spark, StoredStarSchema(warehouse), **filters)
