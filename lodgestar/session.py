"""Spark session setup, checkpointing and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lodgestar.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Parquet v2 uses delta encoding for IDs and timestamps.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Rows are over 10x larger in memory than on disk, so tasks that sort their input need small splits.
SORTED_SPLIT_BYTES = 16 * 2**20
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(SORTED_SPLIT_BYTES)}

_TEMPORARY_SPOOLS: ContextVar[list[str] | None] = ContextVar(
    "temporary_spools", default=None
)


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lodgestar").config(
        map=SETTINGS | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, changes: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``changes``, without affecting other jobs."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | dict(changes)).items():
        session.conf.set(key, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed.

    The directory must be accessible to all executors and survive executor loss.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lodgestar-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputing a result that is read multiple times."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (temp_paths := _TEMPORARY_SPOOLS.get()) is not None:
        temp_paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which gives Spark accurate size statistics and column pruning.

    Prefer this to ``materialize`` for results that are wide or may be small enough to broadcast.
    """
    return _spool(_TEMPORARY_SPOOLS.get(), rows)


@contextmanager
def temporary_spools(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the files written by ``spool`` and ``materialize`` in this block and delete them on exit.

    Yields a ``spool`` function bound to the enclosing scope, for results that must outlive the block.
    """
    outer_paths = _TEMPORARY_SPOOLS.get()
    temp_paths = []
    token = _TEMPORARY_SPOOLS.set(temp_paths)
    try:
        yield partial(_spool, outer_paths)
    finally:
        _TEMPORARY_SPOOLS.reset(token)
        for path in temp_paths:
            Folder(spark, path).delete()


def _spool(made: list[str] | None, rows: DataFrame) -> DataFrame:
    path = new_temp_path(rows.sparkSession, "spool")
    if made is not None:
        made.append(path)
    rows.write.options(**PARQUET_OPTIONS).option(
        "parquet.block.size", SORTED_SPLIT_BYTES
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that small jobs don't leave the cluster idle.

    Results are returned in input order. All jobs finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
