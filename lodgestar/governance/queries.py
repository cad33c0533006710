"""Reports over the ``etl_log`` table in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgestar.governance import reports
from lodgestar.sources.systems import Sources


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per load run with its duration, status, counts, reject rate and notes."""
    return reports.summarize_runs(Sources(spark, source_dir)["etl_log"])


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the results of each data quality rule across runs."""
    return reports.build_rule_scorecard(Sources(spark, source_dir)["etl_log"])


def run_evidence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an ordered audit trail of all runs and their validation results."""
    return reports.build_run_evidence(Sources(spark, source_dir)["etl_log"])


def load_stage_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly duration and rows per second for each load stage, to help detect slowdowns."""
    return reports.compute_stage_throughput(Sources(spark, source_dir)["etl_log"])
