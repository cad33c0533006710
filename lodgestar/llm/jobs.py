"""Spark session helpers for the corpus operators: Python worker setup and scratch space."""

import gc
import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.llm.arrays import SLICE_BYTES
from lodgestar.session import settings, temporary_spools

SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Tasks process one slice at a time, so larger batches only buffer more data in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}

Batches = Iterator[pa.RecordBatch]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Limit the disk usage of a multi-step job to that of its largest step.

    Each step's shuffle files are deleted once its output is written, and its spool is deleted when the
    context exits. Yields a function that persists a result so it outlives the context.
    """
    with settings(spark, SCRATCH_SETTINGS), temporary_spools(spark) as persist:
        yield persist


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that workers can import this library."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _freeze_worker_gc(len(sys.modules))

    configure_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def arrow_column(
    func: Callable[..., pa.Array], data_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one Arrow array per input column."""
    configure_worker_path(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), data_type)(*columns)


def configure_worker_path(spark: SparkSession) -> None:
    """Add the library's location on the driver to the workers' ``PYTHONPATH``, in case it isn't installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@cache
def _freeze_worker_gc(modules: int) -> None:
    """Exclude live objects from garbage collection, once per distinct count of imported ``modules``.

    Workers run a collection after every task, and scanning all imported modules often takes longer than the task.
    """
    gc.collect()
    gc.freeze()
