"""Tests for the corpus operators' resource usage in executor Python workers."""

import gc
import os

import pyarrow as pa
from pyspark.sql import functions as F

from lodgestar import session
from lodgestar.llm import kneser_ney
from lodgestar.llm.arrays import SLICE_BYTES
from lodgestar.llm.jobs import map_batches, scratch_space
from lodgestar.llm.quality import filter_by_perplexity
from tests.llm.support import create_corpus_df, generate_text


def count_python_workers_per_task(plan, parent_count=0):
    """Return the length of the longest chain of Python operators with no shuffle between them."""
    name, children = plan.nodeName(), plan.children()
    count = 0 if "Exchange" in name else parent_count + ("Arrow" in name)
    return max(
        [
            count,
            *(
                count_python_workers_per_task(children.apply(i), count)
                for i in range(children.size())
            ),
        ]
    )


def test_quality_filter_uses_one_worker_per_task(spark, monkeypatch):
    worker_counts, original_spool = [], session._spool

    def spy_spool(created, df):
        plan = df._jdf.queryExecution().executedPlan()
        worker_counts.append(
            count_python_workers_per_task(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )
        return original_spool(created, df)

    monkeypatch.setattr(session, "_spool", spy_spool)
    docs_df = create_corpus_df(
        spark, [(seed, generate_text("north", 50, seed)) for seed in range(12)]
    ).withColumn("lang", F.lit("north"))
    assert filter_by_perplexity(docs_df, kneser_ney.train(docs_df)).count() == 12
    assert max(worker_counts) == 1


def test_map_batches_limits_batch_size_without_truncating_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    text_length = SLICE_BYTES // 10
    texts_df = spark.range(40, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), text_length, "x").alias("text")
    )
    with scratch_space(spark):
        batch_sizes = [
            row.bytes
            for row in map_batches(
                texts_df, measure_batch_sizes, "bytes long"
            ).collect()
        ]
    assert (
        sum(batch_sizes) == 40 * text_length
        and max(batch_sizes) <= SLICE_BYTES + text_length
    )


def test_reused_worker_excludes_modules_from_gc_scans(spark):
    def report_gc_tracking(batches):
        for _ in batches:
            yield pa.record_batch(
                {
                    "worker": [os.getpid()],
                    "searched": [any(obj is pa for obj in gc.get_objects())],
                }
            )

    tasks_df = spark.range(8, numPartitions=8)
    seen_workers = set()
    scanned_on_reuse = []
    for _ in range(10):
        rows = map_batches(
            tasks_df, report_gc_tracking, "worker long, searched boolean"
        ).collect()
        scanned_on_reuse += [row.searched for row in rows if row.worker in seen_workers]
        seen_workers.update(row.worker for row in rows)
    assert scanned_on_reuse and not any(scanned_on_reuse)
