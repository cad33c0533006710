"""An append-only log of each run's start, end, loads and validation results."""

import logging
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lodgestar.governance.reports import summarize_runs, get_validation_results
from lodgestar.sources.files import Folder, to_json
from lodgestar.sources.literals import create_empty_df
from lodgestar.sources.schemas import ETL_LOG, TEXT

logger = logging.getLogger(__name__)

LOG_SCHEMA = StructType([*ETL_LOG, StructField("rule_description", TEXT)])
# Each run has its own range of entry IDs, so concurrent runs need no shared counter.
ENTRY_IDS_PER_RUN = 1_000_000


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class Run:
    """A run in progress. Its methods are thread-safe."""

    def __init__(self, folder: Folder, run_id: int) -> None:
        self.run_id = run_id
        self.records_processed = 0
        self.records_rejected = 0
        self.notes: list[str] = []
        self._folder = folder
        self._entry_count = 0
        self._lock = threading.Lock()

    def log(self, kind: str, entries: Sequence[Mapping[str, Any]]) -> bool:
        """Write entries of one kind. Return False if another run has already claimed this run ID."""
        with self._lock:
            offset = self._entry_count
            self._entry_count += len(entries)
        metadata = {"run_id": self.run_id, "kind": kind, "logged_at": utc_now()}
        entries_with_ids = enumerate(entries, self.run_id * ENTRY_IDS_PER_RUN + offset)
        lines = [
            to_json({"entry_id": entry_id, **metadata, **entry}) + "\n"
            for entry_id, entry in entries_with_ids
        ]
        return self._folder.create_text(
            f"entries/{self.run_id:010d}-{offset:06d}.json", "".join(lines)
        )

    def count(
        self, table: str, processed: int, rejected: int = 0, pending: int = 0
    ) -> None:
        """Add a completed fact load's counts to the totals logged when the run ends."""
        pending_suffix = f", {pending} waiting" if pending else ""
        with self._lock:
            self.records_processed += processed
            self.records_rejected += rejected
            self.notes.append(
                f"{table}: {processed} loaded, {rejected} rejected{pending_suffix}"
            )


class RunLog:
    """A run log stored in a directory that is created on first use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @contextmanager
    def run(self, job_name: str) -> Iterator[Run]:
        """Log a run as ``Running`` on entry and ``Success`` or ``Failure`` on exit, re-raising any exception.

        If the process is killed, no end entry is written and the run stays ``Running`` in the log.
        """
        run = self._start(job_name)
        try:
            yield run
        except BaseException as error:
            run.notes.append(f"{type(error).__name__}: {error}")
            self._end(run, "Failure")
            raise
        self._end(run, "Success")

    def latest_run_id(self) -> int:
        """Return the latest run ID, or 0 if there are no runs. IDs start at 1."""
        return self.folder.highest_number("entries/*-000000.json")

    def entries(self) -> DataFrame:
        if not self.folder.exists("entries"):
            return create_empty_df(self.spark, LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder.path}/entries")

    def runs(self) -> DataFrame:
        """Return one row per run with its end time, duration, status, counts and notes."""
        return summarize_runs(self.entries())

    def validations(self) -> DataFrame:
        """Return one row per validation result."""
        return get_validation_results(self.entries())

    def _start(self, job_name: str) -> Run:
        run_id = self.latest_run_id()
        while True:
            run_id += 1
            run = Run(self.folder, run_id)
            if run.log("start", [{"job_name": job_name, "status": "Running"}]):
                logger.info("run %d (%s) started", run_id, job_name)
                return run

    def _end(self, run: Run, status: str) -> None:
        end_entry = {
            "status": status,
            "records_processed": run.records_processed,
            "records_rejected": run.records_rejected,
            "notes": "\n".join(run.notes),
        }
        run.log("end", [end_entry])
        logger.info("run %d ended: %s", run.run_id, status)
