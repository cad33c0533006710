"""Reconcile fact tables with their sources and repair rows that earlier loads dropped or duplicated.

Each fact is rebuilt against the stored dimensions and compared with the stored table, counting duplicates: first
by daily fingerprint, then row by row on the days that differ. A repair rewrites only the affected month partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.dates import month_key
from lodgestar.operators.aggregates import drill_across, union_all
from lodgestar.operators.joins import salted_join
from lodgestar.operators.missing import repeat_rows
from lodgestar.operators.parcels import sum_by_bucket
from lodgestar.operators.sizes import broadcast_catalog
from lodgestar.session import (
    SMALL_SPLIT_SETTINGS,
    run_concurrently,
    settings,
    spool,
    temporary_spools,
)
from lodgestar.sources.systems import Sources
from lodgestar.warehouse.compaction import fingerprint
from lodgestar.warehouse.loads import CHECKINS, GIFT_SALES, PAYROLL, REVENUE, Fact
from lodgestar.warehouse.schemas import DATED_FACT_SCHEMAS, get_stored_schema
from lodgestar.warehouse.tables import (
    UNRESOLVED,
    Warehouse,
    repartition_if_small,
    get_write_options,
)

# Maps each audited fact to its lineage columns, which only record where a row came from.
LINEAGE = {
    REVENUE: ("transaction_date",),
    CHECKINS: ("event_date",),
    PAYROLL: ("pay_date",),
    GIFT_SALES: ("doc_id", "item_no", "sold_at"),
}
# Target number of rows per bucket; each bucket is compared by one task.
LOT_ROWS = 500_000


def findings_table_name(table: str) -> str:
    return f"{table}_findings"


def reconcile_facts(
    warehouse: Warehouse, sources: Sources, repair: bool = False
) -> DataFrame:
    """Audit the dated facts in one run, logging a validation result for each, and optionally ``repair`` them.

    Each fact's findings table is overwritten with its missing and surplus rows. Return the expected, stored,
    missing, surplus and final row counts per fact and day.
    """
    warehouse.require(*(fact.table for fact in LINEAGE))
    job_name = "audit and repair" if repair else "audit"
    with warehouse.log.run(job_name) as run, temporary_spools(
        warehouse.spark
    ) as retain:

        def audit_and_log(fact: Fact) -> DataFrame:
            with warehouse.transaction() as txn:
                daily_counts = retain(_audit_fact(txn, sources, fact, repair))
            totals = daily_counts.agg(
                *map(F.sum, ("stored_rows", "missing_rows", "surplus_rows"))
            )
            stored_count, missing_count, surplus_count = totals.fillna(0).first()
            result = {
                "rule_name": f"{fact.table}_matches_sources",
                "rule_description": "The fact holds each row as often as the sources call for",
                "records_checked": stored_count + missing_count,
                "records_passed": stored_count - surplus_count,
                "records_failed": missing_count + surplus_count,
            }
            run.log("validation", [result])
            return daily_counts.select(F.lit(fact.table).alias("target_table"), "*")

        with settings(warehouse.spark, SMALL_SPLIT_SETTINGS):
            return union_all(run_concurrently(warehouse.spark, audit_and_log, LINEAGE))


def _audit_fact(
    warehouse: Warehouse, sources: Sources, fact: Fact, repair: bool
) -> DataFrame:
    columns = DATED_FACT_SCHEMAS[fact.table].names
    business_columns = [column for column in columns if column not in LINEAGE[fact]]
    rebuilt = spool(fact.resolve(warehouse, sources))
    expected = rebuilt.filter(F.isnull(UNRESOLVED)).select(columns)
    stored = warehouse.read(fact.table).select(columns)
    days = spool(_compare_daily_fingerprints(expected, stored))
    mismatched_days = days.filter("differs")
    combined = expected.selectExpr(
        "*", "1L AS expected_rows", "0L AS stored_rows"
    ).union(stored.selectExpr("*", "0", "1"))
    bucketed, num_buckets = _assign_buckets(combined, mismatched_days, business_columns)
    is_mismatch = "expected_rows <> stored_rows"
    net_diff = "(expected_rows_subtotal - stored_rows_subtotal)"
    compared = spool(
        sum_by_bucket(bucketed, columns, num_buckets, business_columns).filter(
            f"{is_mismatch} OR {net_diff} <> 0"
        )
    )
    differences = compared.filter(is_mismatch).select(*combined.columns)

    findings = compared.filter(f"{net_diff} <> 0").selectExpr(
        *business_columns,
        f"greatest({net_diff}, 0) AS missing_rows",
        f"greatest(-{net_diff}, 0) AS surplus_rows",
    )
    findings = warehouse.save(findings_table_name(fact.table), findings)
    if repair and not differences.isEmpty():
        _repair_fact(warehouse, fact, differences, days)
        warehouse.truncate(*fact.side_tables)
        fact.set_aside(
            warehouse, rebuilt.filter(F.isnotnull(UNRESOLVED)).select(f"{UNRESOLVED}.*")
        )
    return drill_across(
        ["date_key"],
        days.drop("differs"),
        findings.select("date_key", "missing_rows", "surplus_rows"),
        warehouse.read(fact.table).selectExpr("date_key", "1L AS rows_after"),
    )


def _compare_daily_fingerprints(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the expected and stored row counts per day, with a ``differs`` flag for fingerprint mismatches."""
    daily_stats = union_all(
        df.groupBy("date_key").agg(
            F.count("*").alias(f"{side}_rows"), fingerprint(df).alias(side)
        )
        for side, df in (("expected", expected), ("stored", stored))
    )
    counts = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("expected_rows", "stored_rows")
    )
    return daily_stats.groupBy("date_key").agg(
        *counts, F.expr("NOT max(expected) <=> max(stored) AS differs")
    )


def _assign_buckets(
    df: DataFrame, days: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows for ``days`` with a bucket id (``lot``), and the number of buckets.

    Low-volume days share a bucket, while high-volume days are split by a hash of ``keys``.
    """
    row_count = F.expr("expected_rows + stored_rows")
    first_bucket = F.floor(
        (F.sum(row_count).over(Window.orderBy("date_key")) - row_count) / LOT_ROWS
    )
    bucket_ranges = days.select(
        "date_key",
        first_bucket.alias("first_lot"),
        F.ceil(row_count / LOT_ROWS).alias("lots"),
    )
    bucket_id = F.col("first_lot") + F.pmod(F.xxhash64(*keys), "lots")
    bucketed = _join_days_null_safe(df, bucket_ranges, "inner").select(
        *df.columns, bucket_id.cast("int").alias("lot")
    )
    return bucketed, bucket_ranges.agg(F.expr("max(first_lot + lots)")).first()[0] or 1


def _join_days_null_safe(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Join on ``date_key`` with null-safe equality, so rows with a null date are treated as a separate day."""
    days = broadcast_catalog(days.withColumnRenamed("date_key", "day"))
    return df.join(days, F.expr("date_key <=> day"), how).drop("day")


def _repair_fact(
    warehouse: Warehouse, fact: Fact, differences: DataFrame, days: DataFrame
) -> None:
    """Replace all copies of each mismatched row with the expected number, tagged with the latest load run.

    Stored rows are anti-joined to the differences only on days that contain both valid and invalid rows.
    """
    invalid_counts = differences.groupBy("date_key").agg(
        F.sum("stored_rows").alias("wrong_rows")
    )
    affected_days = spool(_join_days_null_safe(invalid_counts, days, "inner"))
    affected_months = affected_days.agg(F.collect_set(month_key())).first()[0]
    invalid_days = affected_days.filter("wrong_rows > 0")
    partially_valid_days = invalid_days.filter("wrong_rows < stored_rows")

    row_struct = F.struct(*DATED_FACT_SCHEMAS[fact.table].names).alias("row")
    partition_rows = warehouse.read(fact.table).filter(
        F.col("month_key").isin(affected_months)
    )
    valid_dfs = [_join_days_null_safe(partition_rows, invalid_days, "left_anti")]
    if not partially_valid_days.isEmpty():
        candidate_rows = _join_days_null_safe(
            partition_rows, partially_valid_days, "left_semi"
        ).select("*", row_struct)
        rows_to_delete = _join_days_null_safe(
            differences.filter("stored_rows > 0"), partially_valid_days, "left_semi"
        ).select(row_struct)
        valid_dfs.append(
            salted_join(
                candidate_rows,
                rows_to_delete,
                "row",
                "left_anti",
                spread_by=F.spark_partition_id(),
            )
        )
    metadata_columns = {
        "load_run": F.lit(warehouse.state(fact.table).load_count),
        "month_key": month_key(),
    }
    rows_to_insert = repeat_rows(differences, "expected_rows").withColumns(
        metadata_columns
    )

    warehouse.drop_partitions(fact.table, set(map(str, affected_months)))
    repaired = union_all(
        df.to(get_stored_schema(fact.table)) for df in (*valid_dfs, rows_to_insert)
    )
    repaired = repartition_if_small(repaired, union_all([partition_rows, differences]))
    warehouse.write(fact.table, repaired, "append", **get_write_options(fact.table))
    warehouse.restate(fact.table, fact.id_column, fact.time_column)
