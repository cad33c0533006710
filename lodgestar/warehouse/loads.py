"""Incremental fact loads that store each source row exactly once, including late-arriving rows.

A load processes new source rows, plus backlog rows whose bill, hotel, customer or employee was
missing. It reads only the bills and customers those rows reference, so shuffle size scales with
the batch rather than the full history. A single pass over the joins writes the facts and routes
the rows that are still unresolved to the backlog.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import call
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.aggregates import union_all
from lodgestar.operators.joins import long_tail_join, prune_to_ids
from lodgestar.operators.missing import surplus_copies, without_stored
from lodgestar.operators.sizes import is_broadcastable
from lodgestar.session import run_concurrently, spool, temporary_spools
from lodgestar.sources.store import ConcurrentWriteError
from lodgestar.sources.systems import Sources
from lodgestar.warehouse import facts, gifts
from lodgestar.warehouse.backlog import find_unloaded_rows
from lodgestar.warehouse.dimensions import (
    AMENITY,
    CUSTOMER,
    EMPLOYEE,
    GIFT_PRODUCT,
    PRODUCT,
    PROPERTY,
    SHOP,
    Dimension,
    load_dimensions,
)
from lodgestar.warehouse.schemas import EMPTY_RECEIPTS, GIFT_REJECTS
from lodgestar.warehouse.tables import LoadState, Warehouse, repartition_if_small

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A table's state after a load, the number of rejected receipts or items, and the backlog size."""

    state: LoadState
    rejected: int = 0
    waiting: int = 0


@dataclass(frozen=True)
class Fact:
    """Definition and load logic for a fact table with one row per source row matching ``source_filter``.

    ``build`` takes the source rows followed by the ``dimensions``. The table stores the source id in
    ``id_column`` and the event time in ``time_column``; their maximum values are the watermarks.
    """

    table: str
    source_table: str
    dimensions: tuple[Dimension, ...]
    build: Callable[..., DataFrame]
    id_column: str | None = None
    time_column: str | None = None
    source_filter: str = "true"

    @property
    def side_tables(self) -> tuple[str, ...]:
        """Names of the tables holding source rows that could not be loaded into the fact table."""
        return (f"{self.table}_backlog",)

    def is_new(self, state: LoadState) -> Column:
        """Return a predicate matching source rows past the watermarks."""
        return state.is_beyond("id", self.time_column)

    def pending(
        self, warehouse: Warehouse, sources: Sources, retry: bool
    ) -> DataFrame | None:
        """Return new source rows, plus the backlog if ``retry`` is set. None indicates an initial full load."""
        [backlog] = self.side_tables
        id_columns = {self.table: self.id_column, backlog: "id"}
        new_rows = find_unloaded_rows(
            warehouse, self._source_rows(sources), "id", id_columns, without_stored
        )
        if new_rows is None:
            return None
        return spool(
            new_rows.unionByName(warehouse.read(backlog).drop("load_run"))
            if retry
            else new_rows
        )

    def load(
        self,
        warehouse: Warehouse,
        sources: Sources,
        pending: DataFrame | None,
        retry: bool,
    ) -> LoadResult:
        """Append the ``pending`` rows. With ``retry`` they include the backlog, so the backlog is overwritten."""
        df = repartition_if_small(
            self.resolve(warehouse, sources, pending),
            self._source_rows(sources, pending),
        )
        state, unresolved = warehouse.append_resolved(
            self.table, self.source_table, df, self.id_column, self.time_column
        )
        if retry:
            warehouse.truncate(*self.side_tables)
        return LoadResult(
            state, 0 if unresolved is None else self.set_aside(warehouse, unresolved)
        )

    def resolve(
        self, warehouse: Warehouse, sources: Sources, pending: DataFrame | None = None
    ) -> DataFrame:
        """Look up dimension keys for ``pending`` (all source rows if None), marking unmatched rows unresolved."""
        return self.build(
            self._source_rows(sources, pending), *self._dimensions(warehouse, pending)
        )

    def set_aside(self, warehouse: Warehouse, unresolved: DataFrame) -> int:
        """Append unresolved rows to the side tables and return the number of new rejects."""
        warehouse.append_load(*self.side_tables, self.source_table, unresolved, "id")
        return 0

    def _source_rows(
        self, sources: Sources, pending: DataFrame | None = None
    ) -> DataFrame:
        return (
            sources[self.source_table].filter(self.source_filter)
            if pending is None
            else pending
        )

    def _dimensions(
        self, warehouse: Warehouse, batch_df: DataFrame | None
    ) -> list[DataFrame]:
        """Read the dimensions, pruning the growing ones (customer, employee) to the keys in ``batch_df``."""

        def read_dimension(dimension: Dimension) -> DataFrame:
            dimension_df = warehouse.read(dimension.table)
            key = dimension.natural_key
            if batch_df is None or dimension not in (CUSTOMER, EMPLOYEE):
                return dimension_df
            return prune_to_ids(dimension_df, key, batch_df.select(key))

        return [read_dimension(dimension) for dimension in self.dimensions]


class RevenueFact(Fact):
    """Bill line fact, watermarked by id only: lines take their bill's date, and old bills still get new lines."""

    def is_new(self, state: LoadState) -> Column:
        return state.is_beyond("id")

    def resolve(
        self, warehouse: Warehouse, sources: Sources, pending: DataFrame | None = None
    ) -> DataFrame:
        bills = sources["transact"].select(*facts.BILL_COLUMNS)
        if pending is None:
            return self.build(
                self._source_rows(sources), bills, *self._dimensions(warehouse, None)
            )
        if not is_broadcastable(sources["transact"]):
            bills = spool(prune_to_ids(bills, "id", pending.select("transaction_id")))
        return self.build(pending, bills, *self._dimensions(warehouse, bills))

    def set_aside(self, warehouse: Warehouse, unresolved: DataFrame) -> int:
        products = warehouse.read(PRODUCT.table).select("product_key", "description")
        lines = long_tail_join(unresolved, products, "product_key", "left")
        lines_with_description = lines.withColumn(
            "description", F.coalesce("description", "unlisted_product")
        )
        return super().set_aside(warehouse, lines_with_description)


class GiftSalesFact(Fact):
    """Gift sales fact. Each receipt is exploded into rows that are either loaded or quarantined.

    Duplicate documents are stored once per source occurrence, even when they arrive in different loads.
    The quarantine is retried only if a new shop, hotel or product changes the outcome for one of its rows,
    and no row is counted as a reject twice.
    """

    @property
    def side_tables(self) -> tuple[str, ...]:
        return GIFT_REJECTS, EMPTY_RECEIPTS

    def is_new(self, state: LoadState) -> Column:
        return state.is_beyond(self.id_column, self.time_column)

    def pending(
        self, warehouse: Warehouse, sources: Sources, retry: bool
    ) -> DataFrame | None:
        id_columns = dict.fromkeys((self.table, *self.side_tables), self.id_column)
        new_rows = find_unloaded_rows(
            warehouse,
            self._source_rows(sources),
            self.id_column,
            id_columns,
            surplus_copies,
        )
        return None if new_rows is None else spool(new_rows)

    def load(
        self,
        warehouse: Warehouse,
        sources: Sources,
        pending: DataFrame | None,
        retry: bool,
    ) -> LoadResult:
        dimension_counts = [
            warehouse.state(dimension.table).total_rows_loaded
            for dimension in self.dimensions
        ]
        if (
            pending is not None
            and warehouse.notes(self.table).get("members") != dimension_counts
        ):
            quarantined = gifts.rebuild_quarantined_receipts(
                warehouse.read(GIFT_REJECTS)
            )
            retried_items = gifts.resolved_items(
                quarantined, *self._dimensions(warehouse, None)
            )
            if not retried_items.filter(
                "reason IS DISTINCT FROM last_reason"
            ).isEmpty():
                pending = union_all([pending, quarantined])
                warehouse.truncate(GIFT_REJECTS)
        result = super().load(warehouse, sources, pending, retry=False)
        warehouse.annotate(self.table, members=dimension_counts)
        return result

    def resolve(
        self, warehouse: Warehouse, sources: Sources, pending: DataFrame | None = None
    ) -> DataFrame:
        return gifts.build_sales_with_rejects(
            super().resolve(warehouse, sources, pending)
        )

    def set_aside(self, warehouse: Warehouse, unresolved: DataFrame) -> int:
        is_empty = F.col("reason") == gifts.NO_ITEMS
        write_tasks = [
            partial(
                warehouse.append_load,
                table,
                self.source_table,
                unresolved.filter(predicate),
                self.id_column,
            )
            for table, predicate in (
                (GIFT_REJECTS, ~is_empty),
                (EMPTY_RECEIPTS, is_empty),
            )
        ]
        new_rejects = unresolved.filter(~is_empty & ~F.col("is_retry"))
        reject_count, *_ = run_concurrently(
            warehouse.spark, call, [new_rejects.count, *write_tasks]
        )
        return reject_count


class BridgeFact(Fact):
    """Bridge table without a watermark. Every load inserts the missing key pairs."""

    @property
    def side_tables(self) -> tuple[str, ...]:
        return ()

    def pending(self, warehouse: Warehouse, sources: Sources, retry: bool) -> None:
        return None

    def load(
        self,
        warehouse: Warehouse,
        sources: Sources,
        pending: DataFrame | None,
        retry: bool,
    ) -> LoadResult:
        pairs = self.resolve(warehouse, sources)
        missing_pairs = pairs.join(
            warehouse.read(self.table), pairs.columns, "left_anti"
        )
        return LoadResult(
            warehouse.append_load(self.table, self.source_table, missing_pairs)
        )


REVENUE = RevenueFact(
    "fact_revenue",
    "transaction_line",
    (PROPERTY, CUSTOMER, PRODUCT),
    facts.resolve_lines,
    id_column="line_id",
    time_column="transaction_date",
)
CHECKINS = Fact(
    "fact_checkin",
    "hotel_event",
    (PROPERTY, CUSTOMER),
    facts.resolve_checkins,
    id_column="event_id",
    time_column="event_date",
    source_filter=f"event_code = '{facts.CHECKIN}'",
)
GIFT_SALES = GiftSalesFact(
    "fact_gift_shop_sales",
    "gift_transactions",
    (SHOP, PROPERTY, GIFT_PRODUCT),
    gifts.resolved_items,
    id_column="doc_id",
    time_column="sold_at",
)
PAYROLL = Fact(
    "fact_payroll",
    "payroll",
    (PROPERTY, EMPLOYEE),
    facts.resolve_paychecks,
    id_column="payroll_id",
    time_column="pay_date",
)
AMENITIES = BridgeFact(
    "fact_property_amenity", "hotel_property", (PROPERTY, AMENITY), facts.amenity_facts
)
FACTS = (REVENUE, CHECKINS, GIFT_SALES, PAYROLL, AMENITIES)


@dataclass(frozen=True)
class PendingBatch:
    """A fact's pending rows, with the load ``states`` of its tables at the time the rows were selected."""

    fact: Fact
    pending: DataFrame | None
    retry: bool
    states: list[LoadState]

    @classmethod
    def find(
        cls, warehouse: Warehouse, sources: Sources, fact: Fact, retry: bool = True
    ) -> Self:
        """Find the fact's pending rows. Without ``retry``, backlog rows are left for a later load."""
        snapshot = warehouse.snapshot()
        return cls(
            fact,
            fact.pending(snapshot, sources, retry),
            retry,
            _get_load_states(snapshot, fact),
        )

    def load(self, warehouse: Warehouse, sources: Sources) -> LoadResult:
        """Load the batch, committing rows, backlog, rejects and load state atomically."""
        with warehouse.transaction() as txn:
            if _get_load_states(txn, self.fact) != self.states:
                raise ConcurrentWriteError(
                    f"another job changed {self.fact.table} in the meantime"
                )
            result = self.fact.load(txn, sources, self.pending, self.retry)
            backlogged = txn.state(f"{self.fact.table}_backlog").total_rows_loaded
        loaded = result.state.last_load_rows
        logger.info(
            "%s: %d rows loaded, %d rejected, %d waiting",
            self.fact.table,
            loaded,
            result.rejected,
            backlogged,
        )
        return replace(result, waiting=backlogged)


def _get_load_states(warehouse: Warehouse, fact: Fact) -> list[LoadState]:
    return [warehouse.state(table) for table in (fact.table, *fact.side_tables)]


def load_fact(warehouse: Warehouse, sources: Sources, fact: Fact) -> LoadResult:
    """Append a fact table's missing rows without updating its dimensions."""
    with temporary_spools(warehouse.spark):
        return PendingBatch.find(warehouse, sources, fact).load(warehouse, sources)


def load_star(
    warehouse: Warehouse, sources: Sources, fact: Fact, retry: bool = True
) -> LoadResult:
    """Load a fact's dimensions, then the fact table itself."""
    with temporary_spools(warehouse.spark):
        batch = PendingBatch.find(warehouse, sources, fact, retry)
        load_dimensions(
            warehouse, get_dimension_sources(sources, [batch]), fact.dimensions
        )
        return batch.load(warehouse, sources)


def get_dimension_sources(
    sources: Sources, deliveries: Sequence[PendingBatch]
) -> Sources:
    """Return the sources to scan for new dimension members. Only pending lines can introduce new products."""
    lines = next((batch.pending for batch in deliveries if batch.fact is REVENUE), None)
    return sources if lines is None else sources.replacing(transaction_line=lines)


def filter_sources_by_watermark(warehouse: Warehouse, sources: Sources) -> Sources:
    """Filter each fact's source table to rows past the watermarks. The predicate is pushed down to the scan.

    Frequent incremental loads can use the result to avoid reading old files. Late-arriving rows are
    skipped but not lost: the next load from the unfiltered sources picks them up.
    """
    return sources.replacing(
        **{
            fact.source_table: sources[fact.source_table].filter(
                fact.is_new(warehouse.state(fact.table))
            )
            for fact in FACTS
        }
    )
