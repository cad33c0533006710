"""Warehouse refresh: load dimensions, then facts, then validate, recording every step in the run log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from lodgestar.governance.run_log import Run
from lodgestar.quality.warehouse_rules import validate_warehouse
from lodgestar.session import run_concurrently, temporary_spools
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    GIFT_PRODUCT,
    PRODUCT,
    PROPERTY,
    SHOP,
    Dimension,
    load_dimensions,
)
from lodgestar.warehouse.loads import (
    CHECKINS,
    FACTS,
    GIFT_SALES,
    REVENUE,
    PendingBatch,
    Fact,
    LoadResult,
    get_dimension_sources,
    filter_sources_by_watermark,
)
from lodgestar.warehouse.schemas import FACT_SCHEMAS
from lodgestar.warehouse.tables import Warehouse


class LoadRefusedError(RuntimeError):
    """A load would have left the warehouse inconsistent, so nothing was committed."""


@dataclass(frozen=True)
class RunOptions:
    """Options for a warehouse run.

    ``full`` rebuilds all tables and swaps them in atomically. Otherwise each table's new rows are
    committed as soon as they are written, so a restart only repeats unfinished loads.
    ``watermarks_only`` defers late-arriving rows to a later run. ``facts_in_order`` loads facts
    sequentially and stops at the first failure, instead of loading them concurrently.
    """

    full: bool = False
    watermarks_only: bool = False
    facts_in_order: bool = False
    validate: bool = True


def refresh_warehouse(
    warehouse: Warehouse, sources: Sources, options: RunOptions = RunOptions()
) -> int:
    """Refresh all thirteen tables in one logged run and return the run id."""
    with warehouse.log.run(
        "full refresh" if options.full else "incremental load"
    ) as run:
        if options.full:
            with warehouse.transaction() as txn:
                txn.truncate("dim_date")
                results = _rebuild(txn, sources, DIMENSIONS, FACTS, options)
            _log_loads(run, results)
        else:
            extract = (
                filter_sources_by_watermark(warehouse, sources)
                if options.watermarks_only
                else sources
            )
            _load(
                warehouse, extract, DIMENSIONS, FACTS, options, partial(_log_loads, run)
            )
        if options.validate:
            validate_warehouse(warehouse, sources, run)
    return run.run_id


def rebuild_hotel_stars(warehouse: Warehouse, sources: Sources) -> None:
    """Rebuild the revenue and check-in facts and their dimensions, leaving an existing date dimension unchanged."""
    with warehouse.log.run("hotel stars rebuild") as run:
        _log_loads(
            run,
            _rebuild(
                warehouse, sources, (PROPERTY, CUSTOMER, PRODUCT), (REVENUE, CHECKINS)
            ),
        )


def rebuild_gift_star(warehouse: Warehouse, sources: Sources) -> int:
    """Rebuild the gift sales fact and its shop and product dimensions, and return the rejected record count."""
    with warehouse.log.run("gift star rebuild") as run:
        if not warehouse.state(PROPERTY.table).total_rows_loaded:
            raise LoadRefusedError(
                "dim_property is empty, so every sale would be rejected; load it first"
            )
        _log_loads(
            run, _rebuild(warehouse, sources, (SHOP, GIFT_PRODUCT), (GIFT_SALES,))
        )
    return run.records_rejected


def _load(
    warehouse: Warehouse,
    sources: Sources,
    dimensions: Sequence[Dimension],
    facts: Sequence[Fact],
    options: RunOptions,
    on_loaded: Callable[[list[LoadResult]], None],
) -> None:
    def find_pending_batch(fact: Fact) -> PendingBatch:
        return PendingBatch.find(
            warehouse, sources, fact, retry=not options.watermarks_only
        )

    def load_batch(batch: PendingBatch) -> None:
        on_loaded([batch.load(warehouse, sources)])

    with temporary_spools(warehouse.spark):
        batches = run_concurrently(warehouse.spark, find_pending_batch, facts)
        dimension_sources = get_dimension_sources(sources, batches)
        is_whole_warehouse = facts == FACTS
        states = load_dimensions(
            warehouse, dimension_sources, dimensions, extend_calendar=is_whole_warehouse
        )
        on_loaded([LoadResult(state) for state in states])
        if options.facts_in_order:
            for batch in batches:
                load_batch(batch)
        else:
            run_concurrently(warehouse.spark, load_batch, batches)


def _rebuild(
    warehouse: Warehouse,
    sources: Sources,
    dimensions: Sequence[Dimension],
    facts: Sequence[Fact],
    options: RunOptions = RunOptions(),
) -> list[LoadResult]:
    """Truncate and reload tables in one transaction, resetting their surrogate keys and load state."""
    results: list[LoadResult] = []
    with warehouse.transaction() as txn:
        before = txn.snapshot()
        txn.truncate(*(dimension.table for dimension in dimensions))
        txn.truncate(
            *(table for fact in facts for table in (fact.table, *fact.side_tables))
        )
        _load(txn, sources, dimensions, facts, options, results.extend)
        retained_facts = [
            fact
            for fact in FACTS
            if fact not in facts and before.state(fact.table).total_rows_loaded
        ]
        for dimension in dimensions:
            _validate_keys_unchanged(before, txn, dimension, retained_facts)
    return results


def _validate_keys_unchanged(
    before: Warehouse,
    after: Warehouse,
    dimension: Dimension,
    retained_facts: Sequence[Fact],
) -> None:
    """Raise if a partial rebuild drops or remaps surrogate keys in a dimension that retained facts reference."""
    dependent_tables = [
        fact.table for fact in retained_facts if dimension in fact.dimensions
    ]
    if not dependent_tables:
        return
    join_keys = [dimension.key, dimension.natural_key]
    if (
        not before.read(dimension.table)
        .join(after.read(dimension.table), join_keys, "left_anti")
        .isEmpty()
    ):
        raise LoadRefusedError(
            f"rebuilding {dimension.table} changes keys used by {', '.join(dependent_tables)}; run a full refresh"
        )


def _log_loads(run: Run, results: Sequence[LoadResult]) -> None:
    entries = []
    for result in results:
        state = result.state
        if state.target_table in FACT_SCHEMAS:
            run.count(
                state.target_table,
                state.last_load_rows,
                result.rejected,
                result.waiting,
            )
        entries.append(
            {
                "source_table": state.source_table,
                "target_table": state.target_table,
                "rows_loaded": state.last_load_rows,
                "max_id": state.last_load_max_id,
                "max_date": state.last_load_max_date,
            }
        )
    run.log("load", entries)
