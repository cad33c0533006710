from datetime import datetime

import pytest

from lodgestar.governance.load_state import upsert_load_state, read_logged_load_state
from lodgestar.governance.reports import build_rule_scorecard
from lodgestar.governance.run_log import RunLog
from lodgestar.sources.literals import create_literal_df
from lodgestar.sources.schemas import ETL_LOG
from lodgestar.sources.store import TableStore
from tests.support import collect_sorted_rows


def test_run_status_is_running_until_completion(spark, tmp_path):
    log = RunLog(spark, str(tmp_path / "log"))
    assert log.runs().count() == 0
    with log.run("nightly") as run:
        assert collect_sorted_rows(
            log.runs().select("run_id", "status", "end_time")
        ) == [(1, "Running", None)]
        run.count("sales", processed=9, rejected=1)
    summary = log.runs().first()
    assert (summary.status, summary.records_processed, summary.reject_pct) == (
        "Success",
        9,
        10.0,
    )
    assert (
        summary.duration_seconds > 0 and summary.notes == "sales: 9 loaded, 1 rejected"
    )


def test_overlapping_runs_have_separate_ids_and_statuses(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    rule_result = {
        "rule_name": "keys",
        "records_checked": 4,
        "records_passed": 3,
        "records_failed": 1,
    }
    with log.run("outer") as outer_run:
        with pytest.raises(OSError), log.run("inner"):
            raise OSError("disk full")
        outer_run.log("validation", [rule_result])
    runs_df = log.runs().select("run_id", "job_name", "status", "notes")
    assert collect_sorted_rows(runs_df) == [
        (1, "outer", "Success", None),
        (2, "inner", "Failure", "OSError: disk full"),
    ]
    assert collect_sorted_rows(build_rule_scorecard(log.entries())) == [
        ("keys", 1, 1, 75.0, 1, "WARN", 1, 75.0)
    ]


def test_empty_load_preserves_watermark(spark):
    store = TableStore(spark)
    noon = datetime(2024, 1, 1, 12)
    base_entry = {"kind": "load", "source_table": "bills", "target_table": "revenue"}
    initial_load = {
        "entry_id": 1,
        "logged_at": noon,
        "rows_loaded": 5,
        "max_id": 0,
        "max_date": noon,
    }
    empty_load = {"entry_id": 2, "logged_at": datetime(2024, 1, 3)}
    for entry in (initial_load, empty_load):
        upsert_load_state(
            store, create_literal_df(spark, [base_entry | entry], ETL_LOG)
        )
    assert collect_sorted_rows(read_logged_load_state(store)) == [
        ("bills", "revenue", datetime(2024, 1, 3), 0, 5, 0, noon)
    ]


def test_upsert_load_state_handles_overlapping_duplicate_and_out_of_order_batches(
    spark, awkward
):
    entries_df = awkward["etl_log"]
    single_batch_store = TableStore(spark)
    multi_batch_store = TableStore(spark)
    upsert_load_state(single_batch_store, entries_df)
    for predicate in ("entry_id > 120", "entry_id < 200", "entry_id < 200"):
        upsert_load_state(multi_batch_store, entries_df.filter(predicate))
    assert collect_sorted_rows(
        read_logged_load_state(multi_batch_store)
    ) == collect_sorted_rows(read_logged_load_state(single_batch_store))
