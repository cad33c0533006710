import pytest

from lodgestar import cli
from lodgestar.sources.store import TableStore
from lodgestar.warehouse.tables import Warehouse
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands the SOURCES, WAREHOUSE and OUTPUT placeholders to their options."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = {
        "SOURCES": f"--sources={awkward_dir}",
        "WAREHOUSE": f"--warehouse={tmp_path / 'warehouse'}",
        "OUTPUT": f"--output={tmp_path / 'output'}",
    }
    return lambda command: cli.main([options.get(arg, arg) for arg in command.split()])


def test_end_to_end_from_load_to_publish(spark, run, tmp_path, capsys):
    assert run("rebuild-gift-star SOURCES WAREHOUSE") == 1
    for command in (
        "load SOURCES WAREHOUSE --full --no-validation",
        "load SOURCES WAREHOUSE --watermarks-only --no-validation",
        "validate SOURCES WAREHOUSE",
        "audit WAREHOUSE",
        "reconcile SOURCES WAREHOUSE",
        "compact WAREHOUSE --file-mb 64",
        "query dw_monthly_revenue WAREHOUSE OUTPUT",
        "dashboard WAREHOUSE OUTPUT --period 2024-01-01 2024-12-31 --top 5",
        "publish WAREHOUSE OUTPUT",
    ):
        assert run(command) == 0

    runs = (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .log.runs()
        .orderBy("run_id")
        .collect()
    )
    assert [(row.job_name, row.status, row.records_processed > 0) for row in runs] == [
        ("gift star rebuild", "Failure", False),
        ("full refresh", "Success", True),
        ("incremental load", "Success", False),
        ("validation", "Success", False),
        ("audit", "Success", False),
    ]
    output_store = TableStore(spark, str(tmp_path / "output"))
    assert (
        output_store.read("top_properties").count() == 5
        and "dw_monthly_revenue" in output_store
    )
    assert (tmp_path / "output" / "000001-gift-sales" / "README.md").exists()
    assert run("query revenue_by_product WAREHOUSE") == 1
    assert "fact_property_amenity" in capsys.readouterr().out


def test_mirror_fails_on_mismatch_until_run_with_clean(run):
    commands = (
        "mirror SOURCES OUTPUT",
        "mirror SOURCES OUTPUT",
        "mirror SOURCES OUTPUT --clean",
    )
    assert [run(command) for command in commands] == [0, 1, 0]


def test_query_accepts_only_supported_options(spark, run, tmp_path):
    assert run("query top_properties SOURCES OUTPUT --hotel O'Hara's") == 0
    output_df = TableStore(spark, str(tmp_path / "output")).read("top_properties")
    assert [row.property_name for row in output_df.collect()] == ["O'Hara's"]
    assert run("query revenue_by_product SOURCES --top 5") == 1


def test_merge_summary_and_apply_load_log_are_idempotent(
    spark, run, awkward_dir, tmp_path
):
    output_store = TableStore(spark, str(tmp_path / "output"))
    snapshots = []
    for _ in range(2):
        assert (
            run(
                f"merge-summary SOURCES OUTPUT --delivery={awkward_dir}/transaction_line.parquet"
            )
            == 0
        )
        assert run("apply-load-log SOURCES OUTPUT") == 0
        snapshots.append(
            [
                collect_sorted_rows(output_store.read(name))
                for name in ("monthly_revenue_summary", "load_state")
            ]
        )
    assert snapshots[0] == snapshots[1] and all(snapshots[0])


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "Headline revenue, bills and check-ins." in capsys.readouterr().out


def test_stream_processes_available_data_and_exits(spark, run, awkward, tmp_path):
    awkward["hotel_event"].write.parquet(str(tmp_path / "landing" / "hotel_event"))
    assert (
        run(f"stream movements SOURCES WAREHOUSE --landing={tmp_path / 'landing'}") == 0
    )
    assert (
        Warehouse(spark, str(tmp_path / "warehouse")).read("daily_movements").count()
        > 0
    )
