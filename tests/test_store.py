from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lodgestar.operators.merge import upsert
from lodgestar.session import (
    run_concurrently,
    new_temp_path,
    get_checkpoint_dir,
    spool,
    temporary_spools,
)
from lodgestar.sources.store import ConcurrentWriteError, MissingTableError, TableStore
from lodgestar.sources.systems import Sources
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "with space"))


def test_append_adds_rows_and_overwrite_preserves_reader_snapshot(spark, store):
    store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(2, 3), "append")
    snapshot_df = store.read("numbers")
    snapshot_paths = store.paths("numbers")
    store.write("numbers", spark.range(9, 10))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(TableStore(spark, store.root).read("numbers")) == [(9,)]
    assert store.obsolete_paths() == sorted(snapshot_paths)


def test_append_requires_matching_schema(spark, store):
    store.write("numbers", spark.range(1))
    with pytest.raises(ValueError, match="other columns"):
        store.write("numbers", spark.range(1).toDF("number"), "append")
    store.truncate("numbers")
    store.write("numbers", spark.range(1).toDF("number"), "append")
    assert store.read("numbers").columns == ["number"]


def test_table_is_readable_after_deleting_obsolete_manifests(spark, store):
    for row_count in (1, 2, 3):
        store.write("numbers", spark.range(row_count))
    for path in store.obsolete_manifests():
        Path(path).unlink()
    assert store.read("numbers").count() == 3


def test_empty_table_preserves_schema(spark, store):
    assert store.save("nothing", spark.range(0)).dtypes == [("id", "bigint")]
    with pytest.raises(MissingTableError):
        store.read("never written")


def test_partial_write_is_not_committed(spark, store):
    store.write("numbers", spark.range(1))
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        store.write("numbers", failing_df, "append")
    assert collect_sorted_rows(store.read("numbers")) == [(0,)]


def test_transaction_commits_atomically(spark, store):
    with pytest.raises(KeyError), store.transaction() as txn:
        txn.write("lost", spark.range(1))
        raise KeyError
    with store.transaction() as txn:
        txn.write("one", spark.range(1))
        txn.annotate("one", seen=1)
        txn.write("two", txn.read("one"))
        assert store.names() == []
    assert (store.names(), store.notes("one")) == (["one", "two"], {"seen": 1})


def test_concurrent_writers_conflict_only_on_same_table(spark, store):
    other_store = TableStore(spark, store.root)
    with store.transaction() as txn:
        txn.write("mine", spark.range(1))
        other_store.write("theirs", spark.range(1))
    with pytest.raises(
        ConcurrentWriteError, match="theirs"
    ), store.transaction() as txn:
        txn.write("theirs", spark.range(5, 6), "append")
        other_store.write("theirs", spark.range(1, 2), "append")
    assert store.names() == ["mine", "theirs"]
    assert collect_sorted_rows(store.read("theirs")) == [(0,), (1,)]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def upsert_rows(*rows):
        upsert(
            store,
            "days",
            create_df(spark, "day int, total int, year int", rows),
            ["year", "day"],
            "year",
        )

    upsert_rows((1, 10, 2023), (1, 20, 2024), (2, 30, 2024))
    unaffected_paths = [path for path in store.paths("days") if path.endswith("2023")]
    for _ in range(2):
        upsert_rows((2, 31, 2024), (3, 40, 2024), (1, 50, 2025))
    assert [
        row.total for row in store.read("days").orderBy("year", "day").collect()
    ] == [10, 20, 31, 40, 50]
    assert len(store.paths("days")) == 3 and unaffected_paths[0] in store.paths("days")


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "anything").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_sources_return_same_rows_across_file_formats(
    spark, awkward, tmp_path, file_format
):
    hotels_df = awkward["hotel_property"]
    hotels_df.write.save(str(tmp_path / f"hotel_property.{file_format}"), file_format)
    assert collect_sorted_rows(
        Sources(spark, str(tmp_path), file_format)["hotel_property"]
    ) == collect_sorted_rows(hotels_df)


def test_temporary_spools_are_deleted_on_exit_unless_retained(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    with temporary_spools(spark) as retain:
        [temp_df] = run_concurrently(spark, spool, [spark.range(3)])
        retained_df = retain(temp_df)
    assert collect_sorted_rows(retained_df) == [(0,), (1,), (2,)]
    assert all(map(Path.exists, get_input_paths(retained_df))) and not any(
        map(Path.exists, get_input_paths(temp_df))
    )
