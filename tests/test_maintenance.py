"""Tests for warehouse compaction and reconciliation."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lodgestar.plans.refresh import RunOptions, refresh_warehouse
from lodgestar.warehouse import compaction, loads, reconcile
from lodgestar.warehouse.reconcile import findings_table_name, reconcile_facts
from lodgestar.warehouse.schemas import FACT_SCHEMAS
from lodgestar.warehouse.tables import Warehouse, get_write_options
from tests.support import collect_sorted_rows


@pytest.fixture
def fragmented(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for condition in ("id < 300", "true"):
        loads.load_star(
            warehouse,
            awkward.replacing(hotel_event=awkward["hotel_event"].filter(condition)),
            loads.CHECKINS,
        )
    return warehouse


def test_compaction_preserves_rows_and_state_and_deletes_replaced_files(fragmented):
    rows = collect_sorted_rows(fragmented.read("fact_checkin"))
    state = fragmented.state("fact_checkin")
    stats_before = compaction.storage_summary(fragmented, ["fact_checkin"]).first()
    assert compaction.compact_warehouse(fragmented) == []
    stats_after = compaction.storage_summary(fragmented, ["fact_checkin"]).first()
    assert (
        collect_sorted_rows(fragmented.read("fact_checkin")),
        fragmented.state("fact_checkin"),
    ) == (rows, state)
    parquet_files = list(Path(fragmented.root, "fact_checkin").rglob("*.parquet"))
    assert (
        len(parquet_files)
        == stats_after.data_files
        == stats_after.partitions
        < stats_before.data_files
    )

    manifest_path = fragmented.manifest_path()
    compaction.compact_warehouse(fragmented)
    assert fragmented.manifest_path() == manifest_path


def test_compaction_reports_and_retains_replaced_files_from_other_runs(
    spark, fragmented
):
    snapshot_df = fragmented.read("fact_checkin")
    replaced_paths = compaction.compact_warehouse(Warehouse(spark, fragmented.root))
    assert replaced_paths and all(Path(path).exists() for path in replaced_paths)
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        fragmented.read("fact_checkin")
    )


def test_compaction_uses_one_task_per_output_file(spark):
    df = spark.range(2400).selectExpr("id", "int(202401 + id % 12) AS month_key")
    file_counts = dict.fromkeys(range(202401, 202413), 1) | {202403: 3}
    repartitioned_df = compaction.repartition_by_file_counts(
        df, F.col("month_key"), file_counts
    )
    partitions = sorted(
        {
            tuple(row)
            for row in repartitioned_df.select(
                F.spark_partition_id(), "month_key"
            ).collect()
        }
    )
    assert partitions == list(
        enumerate(month for month, count in file_counts.items() for _ in range(count))
    )


def test_fingerprint_is_row_count_and_exact_hash_sum(spark):
    df = spark.range(1000)
    hash_sum = sum(row[0] for row in df.selectExpr("xxhash64(id, false)").collect())
    assert df.agg(compaction.fingerprint(df)).first()[0] == f"1000:{hash_sum}"
    assert df.limit(0).agg(compaction.fingerprint(df)).first()[0] == "0"


def test_compaction_does_not_publish_corrupted_output(fragmented, monkeypatch):
    original_paths = fragmented.paths("fact_checkin")
    original_write = Warehouse.write

    def write_corrupted(store, name, df, *args, **options):
        return original_write(
            store,
            name,
            df.withColumn("customer_key", -F.col("customer_key")),
            *args,
            **options,
        )

    monkeypatch.setattr(Warehouse, "write", write_corrupted)
    with pytest.raises(compaction.CompactionError):
        compaction.compact_table(fragmented, "fact_checkin")
    assert fragmented.paths("fact_checkin") == original_paths


def test_reconcile_detects_missing_and_duplicate_rows_and_repairs_only_on_request(
    spark, awkward, at_scale
):
    warehouse = Warehouse(spark)
    table = "fact_gift_shop_sales"
    refresh_warehouse(warehouse, awkward, RunOptions(validate=False))
    sales = warehouse.read(table)
    state = warehouse.state(table)
    first_month, last_month = sales.agg(F.min("month_key"), F.max("month_key")).first()
    duplicate_df, missing_df = (
        sales.filter(F.col("month_key") == month) for month in (first_month, last_month)
    )
    warehouse.write(table, duplicate_df, "append", **get_write_options(table))
    warehouse.drop_partitions(table, [str(last_month)])
    warehouse.restate(table, "doc_id", "sold_at")

    mismatch_counts = missing_df.count(), duplicate_df.count()
    for repair, expected_counts in (
        (False, mismatch_counts),
        (True, mismatch_counts),
        (False, (0, 0)),
    ):
        daily_findings = reconcile_facts(warehouse, awkward, repair)
        for findings in (daily_findings, warehouse.read(findings_table_name(table))):
            assert (
                findings.agg(F.sum("missing_rows"), F.sum("surplus_rows"))
                .fillna(0)
                .first()
                == expected_counts
            )
    assert (collect_sorted_rows(warehouse.read(table)), warehouse.state(table)) == (
        collect_sorted_rows(sales),
        state,
    )
    assert collect_sorted_rows(
        warehouse.log.validations().groupBy("status").count()
    ) == [("PASS", 10), ("WARN", 2)]
    refresh_warehouse(warehouse, awkward, RunOptions(validate=False))
    assert {warehouse.state(fact).last_load_rows for fact in FACT_SCHEMAS} == {0}


def test_repair_preserves_valid_rows_and_load_runs_on_corrupted_days(
    fragmented, awkward, monkeypatch
):
    monkeypatch.setattr(reconcile, "LINEAGE", {loads.CHECKINS: ("event_date",)})
    monkeypatch.setattr(reconcile, "LOT_ROWS", 100)
    table = "fact_checkin"
    original_df = fragmented.read(table)
    has_bad_key = F.expr("load_run = 2 AND event_id % 3 = 0")
    corrupted_columns = {
        "customer_key": F.when(has_bad_key, -1).otherwise(F.col("customer_key")),
        "event_date": F.expr("if(load_run = 2 AND event_id % 3 = 1, NULL, event_date)"),
    }
    fragmented.rewrite(table, original_df.withColumns(corrupted_columns))
    bad_count = original_df.filter(has_bad_key).count()
    findings = reconcile_facts(fragmented, awkward, repair=True)
    assert bad_count and findings.agg(
        F.sum("missing_rows"), F.sum("surplus_rows")
    ).first() == (bad_count, bad_count)
    assert collect_sorted_rows(fragmented.read(table)) == collect_sorted_rows(
        original_df
    )
