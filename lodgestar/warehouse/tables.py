"""Warehouse table storage and load state tracking."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from lodgestar.functions.dates import month_key
from lodgestar.governance.run_log import RunLog, utc_now
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.sizes import estimate_size_bytes
from lodgestar.sources.literals import create_empty_df
from lodgestar.sources.schemas import TEXT, TIME, record
from lodgestar.sources.store import TableStore
from lodgestar.warehouse.schemas import (
    DATED_FACT_SCHEMAS,
    LOAD_STATE_SCHEMA,
    LOADED_TABLE_SCHEMAS,
    get_stored_schema,
)

UNRESOLVED = "unresolved"
# Below this input size, writing one file per task and month would produce many small files.
REPARTITION_THRESHOLD_BYTES = 16 * 2**20


@dataclass(frozen=True)
class LoadState:
    """A table's incremental load state: id and source timestamp watermarks, and a checksum of all ids."""

    target_table: str
    source_table: str | None = None
    load_count: int = 0
    last_load_date: datetime | None = None
    last_load_rows: int = 0
    total_rows_loaded: int = 0
    last_load_max_id: int | None = None
    last_load_max_date: datetime | None = None
    id_checksum: int = 0

    def is_beyond(self, id_column: str, time_column: str | None = None) -> Column:
        """Return a predicate for source rows past either watermark, which cannot have been loaded yet."""
        if self.last_load_max_id is None:
            return F.lit(True)
        is_past_watermark = F.col(id_column) > self.last_load_max_id
        if time_column:
            is_past_watermark |= F.col(time_column) > F.lit(
                self.last_load_max_date.isoformat()
            ).cast(TIME)
        return is_past_watermark


class Warehouse(TableStore):
    """A table store for the star schema, with per-table load state and an ETL run log."""

    @property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/etl_log")

    def read(self, name: str) -> DataFrame:
        """Read a table. Return an empty DataFrame for a star schema table that has not been loaded yet."""
        if name in LOADED_TABLE_SCHEMAS and name not in self:
            return create_empty_df(self.spark, get_stored_schema(name))
        return super().read(name)

    def state(self, table: str) -> LoadState:
        state_fields = dict(self.notes(table).get("load", {"target_table": table}))
        for name in ("last_load_date", "last_load_max_date"):
            if state_fields.get(name):
                state_fields[name] = datetime.fromisoformat(state_fields[name])
        return LoadState(**state_fields)

    def append_load(
        self,
        table: str,
        source_table: str,
        df: DataFrame,
        id_column: str | None = None,
        time_column: str | None = None,
    ) -> LoadState:
        """Append ``df`` and upsert the table's load state in a single transaction.

        Each row gets a ``load_run`` audit column with the table's load sequence number. Dated facts
        are partitioned by month and sorted by day within each file, so date filters can prune
        partitions and row groups. An empty load leaves the watermarks unchanged.
        """
        return self.append_resolved(table, source_table, df, id_column, time_column)[0]

    def append_resolved(
        self,
        table: str,
        source_table: str,
        df: DataFrame,
        id_column: str | None = None,
        time_column: str | None = None,
    ) -> tuple[LoadState, DataFrame | None]:
        """Append like ``append_load``, excluding dated fact rows with a non-null ``UNRESOLVED`` struct.

        Return the new load state and the unresolved structs, if any. Both come from a single pass.
        """
        with self.transaction() as txn:
            previous_state = txn.state(table)
            schema = get_stored_schema(table)
            unresolved_column = UNRESOLVED if UNRESOLVED in df.columns else None
            is_resolved = (
                F.isnull(unresolved_column) if unresolved_column else F.lit(True)
            )
            df = df.withColumn("load_run", F.lit(previous_state.load_count + 1))
            if table in DATED_FACT_SCHEMAS:
                df = df.withColumn(
                    "month_key", F.when(is_resolved, F.zeroifnull(month_key()))
                )
            df = df.to(
                schema.add(df.schema[unresolved_column])
                if unresolved_column
                else schema
            )
            metric_exprs = _build_load_metrics(df, id_column, time_column, is_resolved)
            result = txn.write(
                table,
                df,
                "append",
                measures=metric_exprs,
                aside=unresolved_column,
                **get_write_options(table),
            )
            new_state = LoadState(
                target_table=table,
                source_table=source_table,
                load_count=previous_state.load_count + 1,
                last_load_date=utc_now(),
                last_load_rows=result["row_count"],
                total_rows_loaded=previous_state.total_rows_loaded
                + result["row_count"],
                last_load_max_id=_max_non_null(
                    previous_state.last_load_max_id, result.get("last_load_max_id")
                ),
                last_load_max_date=_max_non_null(
                    previous_state.last_load_max_date, result.get("last_load_max_date")
                ),
                id_checksum=previous_state.id_checksum + result.get("id_checksum", 0),
            )
            txn.annotate(table, load=asdict(new_state))
        return new_state, result.get("aside")

    def restate(self, table: str, id_column: str, time_column: str) -> None:
        """Recompute a fact table's row count, watermarks and checksum from its current rows."""
        with self.transaction() as txn:
            df = txn.read(table)
            metric_exprs = _build_load_metrics(df, id_column, time_column, F.lit(True))
            metrics = (
                df.agg(F.count("*").alias("total_rows_loaded"), *metric_exprs)
                .first()
                .asDict()
            )
            txn.annotate(table, load=asdict(replace(txn.state(table), **metrics)))

    def rewrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with a new version of the same rows, preserving its load state."""
        with self.transaction() as txn:
            state = txn.state(table)
            metadata = txn.notes(table)
            result = txn.write(table, df, **get_write_options(table))
            if result["row_count"] != state.total_rows_loaded:
                raise ValueError(
                    f"a rewrite of {table} must keep its {state.total_rows_loaded} rows"
                )
            txn.annotate(table, **metadata)

    def load_states(self) -> DataFrame:
        """Return the committed load states, one row per source and target table pair."""
        manifest = self.manifest_path()
        if manifest is None:
            return create_empty_df(self.spark, LOAD_STATE_SCHEMA)
        schema = record(
            tables=MapType(TEXT, record(notes=record(load=LOAD_STATE_SCHEMA)))
        )
        tables = (
            self.spark.read.schema(schema).json(manifest).select(F.explode("tables"))
        )
        return tables.filter("value.notes.load IS NOT NULL").select(
            "value.notes.load.*"
        )

    def status(self, tables: Iterable[str]) -> DataFrame:
        """Return each table's row count, computed from its data files, and an ``OK`` or ``EMPTY`` status."""
        snapshot = self.snapshot()
        counts = union_all(
            snapshot.read(table).selectExpr(
                f"'{table}' AS table_name", "count(*) AS row_count"
            )
            for table in tables
        )
        return counts.withColumn("status", F.expr("if(row_count > 0, 'OK', 'EMPTY')"))


def drop_audit_columns(df: DataFrame, lineage_columns: Sequence[str] = ()) -> DataFrame:
    """Drop ``load_run``, the ``month_key`` partition column and the given lineage columns."""
    return df.drop("load_run", "month_key", *lineage_columns)


def get_write_options(table: str) -> dict[str, Any]:
    """Return the partitioning and sort options for writing a table."""
    dated_fact_options = {
        "partition_by": "month_key",
        "sort_by": ("month_key", "date_key"),
    }
    return dated_fact_options if table in DATED_FACT_SCHEMAS else {}


def repartition_if_small(fact_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Rebalance ``fact_df`` by month if the ``source_df`` it was derived from is small.

    Otherwise each task writes one file per month. Shuffling fully built fact rows takes several times
    their stored size, so those files are instead merged by a single compaction after many loads.
    """
    if estimate_size_bytes(source_df) > REPARTITION_THRESHOLD_BYTES:
        return fact_df
    return fact_df.withColumn("month_key", month_key()).hint("rebalance", "month_key")


def is_first_per_source_row(df: DataFrame) -> Column:
    """Return a predicate matching one stored row per source row. For a receipt, this is its first item."""
    return F.expr("coalesce(item_no, 1) = 1" if "item_no" in df.columns else "true")


def id_checksum(id_column: str, condition: Column) -> Column:
    """Return an order-independent checksum of the ids in rows matching ``condition``.

    Checksums are additive across batches. The result is null on overflow.
    """
    return F.try_sum(F.when(condition, F.hash(id_column)).otherwise(0))


def _build_load_metrics(
    df: DataFrame, id_column: str | None, time_column: str | None, condition: Column
) -> list[Column]:
    metric_exprs = []
    if time_column:
        metric_exprs.append(
            F.max(F.when(condition, F.col(time_column)))
            .cast(TIME)
            .alias("last_load_max_date")
        )
    if id_column:
        checksum = id_checksum(id_column, condition & is_first_per_source_row(df))
        metric_exprs.append(
            F.max(F.when(condition, F.col(id_column))).alias("last_load_max_id")
        )
        metric_exprs.append(F.zeroifnull(checksum).alias("id_checksum"))
    return metric_exprs


def _max_non_null(*values: Any) -> Any:
    return max((value for value in values if value is not None), default=None)
